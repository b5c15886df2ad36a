"""DataFrame transformations over the live catalog and the snapshot history."""
