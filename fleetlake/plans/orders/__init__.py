"""Maintenance, pagination and reporting jobs for the shop's order table."""
