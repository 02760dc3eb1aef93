"""Preparation of text corpora for training language models: cleaning, deduplication, mixing and tokenizing."""
