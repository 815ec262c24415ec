"""Fitted steps: k-means segments, classifiers and their evaluation."""
