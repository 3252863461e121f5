"""End-to-end jobs composed from the operators: cleaning, analysis, loading, refresh."""
