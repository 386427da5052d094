"""Operators for preparing text corpora: formatting, filtering, deduplication, scoring, packing and search."""
