"""Operators for preparing text corpora: deduplication, labelling, mixing, encoding, archives."""
