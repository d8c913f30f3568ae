"""Skew-resistant per-key row selection, joins, ranking, quantiles and nearest-neighbor search."""
