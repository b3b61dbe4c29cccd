"""Counting, encoding, decoding and packing tokens."""
