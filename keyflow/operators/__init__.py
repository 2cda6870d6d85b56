"""DataFrame operators: rows, aggregation, joins, user functions, windows, panes, sketches."""
