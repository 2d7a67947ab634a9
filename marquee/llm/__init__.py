"""Operators for preparing text corpora: fingerprints, tokens, near copies, filters, packing."""
