"""Weighted samples: quantile cut points, cumulative weight and equal-weight buckets."""
