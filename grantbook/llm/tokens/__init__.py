"""Byte-pair encoding (BPE) with pretrained vocabularies: token counting, encoding and decoding."""
