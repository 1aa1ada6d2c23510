"""Single and batch queries that the statistics service runs against a store."""
