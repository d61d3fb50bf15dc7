"""Reports on the accident history and the warehouse."""
