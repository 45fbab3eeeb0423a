"""Preparation of text corpora for training: quality, duplicates, language, toxicity, mixing, tokens."""
