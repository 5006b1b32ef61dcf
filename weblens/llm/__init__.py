"""Preparing text corpora for language-model training: extraction, filters, deduplication, mixing."""
