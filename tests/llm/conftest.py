"""The corpus tests use the shared Spark session."""
