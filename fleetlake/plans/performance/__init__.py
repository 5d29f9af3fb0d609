"""Statement statistics, waits, sessions and locks captured from every instance in the fleet."""
