"""Object contracts, table loading and the versioned table store."""
