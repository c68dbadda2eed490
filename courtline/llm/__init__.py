"""Preparing text corpora for language-model training: filters, deduplication, chat formatting and packing."""
