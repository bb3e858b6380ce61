"""Preparing text corpora for language-model training: deduplication, filtering, privacy, mixing, tokens."""
