"""Readers and writers for input tables, CSV files, stored results and scratch space."""
