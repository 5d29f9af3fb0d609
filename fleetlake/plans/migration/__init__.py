"""Table migration, backup and reconciliation."""
