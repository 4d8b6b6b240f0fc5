"""DataFrame operators: lookups, joins, counts, rankings, reports, trees, batches, estimates."""
