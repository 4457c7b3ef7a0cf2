"""DataFrame operators: time-series windows, reshaping, joins, aggregates, ranking."""
