"""Writers: labelled folders, JSON lines and arrays, and keyed target tables."""
