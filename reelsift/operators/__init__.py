"""DataFrame operators: record reshaping, cleaning, filters, joins, profiles, pivots, rows, sketches."""
