"""Preparing text corpora for language-model training: languages, duplicates, quality, mixing, packing."""
