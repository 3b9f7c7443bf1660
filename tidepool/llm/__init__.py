"""Preparation of text corpora for training language models: one module for each operation."""
