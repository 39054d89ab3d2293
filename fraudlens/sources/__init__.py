"""Reading landing tables and persisting catalog tables."""
