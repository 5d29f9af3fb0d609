"""Maintenance planning based on each instance's inventory."""
