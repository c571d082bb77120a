"""Table readers, writers and topic connectors."""
