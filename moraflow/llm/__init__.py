"""Jobs that prepare a text corpus for training: language, duplicates, passages, mixing, packing and search."""
