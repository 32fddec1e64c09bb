"""DataFrame -> DataFrame operators: cleaning, quality, dimensions, facts, joins, metrics."""
