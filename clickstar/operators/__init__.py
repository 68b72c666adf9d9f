"""Reusable DataFrame operators: positions, running totals, dimensions, aggregates, quantiles."""
