"""Operators for preparing text corpora: scans, scoring, near-duplicate joins, packing."""
