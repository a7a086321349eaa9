"""Preparation of text corpora: extraction, filtering, deduplication, formatting and encoding."""
