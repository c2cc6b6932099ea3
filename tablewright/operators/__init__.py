"""Reusable DataFrame operators: orderings, statistics, grids, mutations, splits."""
