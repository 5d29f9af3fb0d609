"""Service events and air-quality readings."""
