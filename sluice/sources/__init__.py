"""Readers for the sensor and change-data tables, as batches or streams."""
