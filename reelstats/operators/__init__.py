"""Building blocks: filters, per-movie aggregates, joins and ranking."""
