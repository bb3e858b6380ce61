"""Relational building blocks the reports share: as-of join, aggregates, joins, top-k."""
