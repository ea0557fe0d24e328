"""DataFrame operators: typing, deduplication, merges, indicators, reports."""
