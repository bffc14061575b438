"""Preparation of text and vectors for training: filtering, deduplication, search, mixing and packing."""
