"""Rates, trends and alerts over scraped metric series."""
