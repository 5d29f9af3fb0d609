"""Map layers, road networks and vehicle traces."""
