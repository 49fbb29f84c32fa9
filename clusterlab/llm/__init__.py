"""Operators that prepare text corpora for training: language, duplicates, tokens, packing."""
