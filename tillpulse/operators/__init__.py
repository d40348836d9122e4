"""Reusable DataFrame transforms: cleaning, joins, ordered-series and graph operators."""
