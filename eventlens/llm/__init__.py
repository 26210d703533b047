"""Preparing text corpora for training language models: filtering, deduplication, mixing and tokenizing."""
