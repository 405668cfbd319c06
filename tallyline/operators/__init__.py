"""DataFrame operators: filters, measures, analytics, joins, quality checks,
ranking, operations reports and the batch replay of the stream watermark."""
