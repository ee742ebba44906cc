"""Preparation of text for training language models: filters, near-duplicates, mixing and scoring."""
