"""Per-file licence detection for a collection of repositories."""
