"""Job-agnostic utilities: SQL expressions, joins, row numbering and graph algorithms."""
