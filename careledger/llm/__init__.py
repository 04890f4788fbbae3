"""Preparing text corpora for language-model training: deduplication, filters, scores and mixing."""
