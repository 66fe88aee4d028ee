"""Preparation of text corpora for training language models: filters, duplicates, mixing and packing."""
