"""Preparation of text corpora for language-model training: quality rules, deduplication,
decontamination, private-data surrogates, archives, formatting, tokens and shards."""
