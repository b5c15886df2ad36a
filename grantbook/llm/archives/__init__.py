"""Web archives: reading the legacy ARC format, converting it to WARC, and reading WARC."""
