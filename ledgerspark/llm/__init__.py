"""Operators that prepare text corpora: filtering, scoring, deduplication, packing."""
