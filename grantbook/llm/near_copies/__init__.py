"""Near-duplicate clustering of texts by SimHash fingerprint and of embeddings by cosine similarity."""
