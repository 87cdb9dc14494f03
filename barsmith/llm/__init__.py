"""Preparation of text corpora for model training: counting, filtering,
deduplication, mixing, search and archiving of documents."""
