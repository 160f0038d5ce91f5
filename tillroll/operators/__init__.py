"""DataFrame-to-DataFrame building blocks: filters, totals, joins, ranking and more."""
