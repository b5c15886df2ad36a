"""Data I/O: declared schemas, input tables, text exports and transactional table storage."""
