"""SQL user-defined functions (UDFs) for analysts."""
