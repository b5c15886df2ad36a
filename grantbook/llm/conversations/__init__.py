"""Repair chat transcripts with minimum-cost edits so that user and assistant turns alternate."""
