"""Relational operators: plain DataFrame -> DataFrame functions."""
