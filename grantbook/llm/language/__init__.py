"""Language identification with a small byte-level convolutional network."""
