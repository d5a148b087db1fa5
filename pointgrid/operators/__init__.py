"""DataFrame operators: filters, covers, joins, layout, limits."""
