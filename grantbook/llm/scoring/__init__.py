"""Text likelihood scoring with models trained on a corpus: byte-level context-tree weighting and word counts."""
