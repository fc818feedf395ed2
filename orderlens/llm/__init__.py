"""Preparing text corpora for language-model training: extraction, duplicates, personal
data, secrets, quality, mixing, packing and search."""
