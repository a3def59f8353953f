"""Reusable DataFrame operators: dedup, bounded broadcast joins, top-k, buckets,
histograms, exact quantiles and distributed running sums."""
