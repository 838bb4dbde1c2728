"""Shared utilities for corpus operators: tokenization, seeded sampling and recurrences."""
