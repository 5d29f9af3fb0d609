"""Server, operations and application logs: parsing, loading, reports, search and retention."""
