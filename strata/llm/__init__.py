"""Preparing text corpora for language-model training: quality, safety, duplicates and mixing."""
