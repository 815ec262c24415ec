"""Operators that prepare text for language-model training: filters, scores, dedup, packing."""
