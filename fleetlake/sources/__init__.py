"""Readers and writers for input tables, stored results, text formats and relational databases."""
