"""DataFrame operators: cleaning, ordering, sentiment, themes, keywords, metrics, insights, sketches, warehouse."""
