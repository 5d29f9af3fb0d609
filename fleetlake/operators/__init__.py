"""Reusable DataFrame transformations, designed to handle heavily skewed keys."""
