"""Preparing text corpora for language-model training: archives, cleaning, duplicates, packing."""
