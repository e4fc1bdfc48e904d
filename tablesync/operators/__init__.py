"""DataFrame operators: cleaning, lookups, deduplication, reconciliation, merges,
quality checks, run history, reports and approximate statistics."""
