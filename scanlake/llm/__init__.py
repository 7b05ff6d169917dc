"""Corpus preparation for language-model training: tokenising, filtering, deduplication and scoring."""
