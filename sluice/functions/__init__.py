"""Column expressions: tolerant number parsing, window bounds and text rendering."""
