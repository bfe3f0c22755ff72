"""Data I/O: declared schemas, input tables, storage layers and scratch space."""
