"""DataFrame operators of the warehouse: cleaning, checks, ranking, dedupe, sketches, graphs."""
