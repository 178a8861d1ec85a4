"""DataFrame operators for vector search, joins, pair finding, grouping and summaries."""
