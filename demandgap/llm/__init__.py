"""Corpus preparation for language-model training: cleaning, deduplication, tokenising, packing."""
