"""Fill-in-the-middle (FIM) examples: split texts into three parts, reorder them and restore the originals."""
