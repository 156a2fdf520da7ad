"""Operators for preparing text corpora: counting, filtering, deduplicating and packing documents."""
