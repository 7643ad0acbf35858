"""Reusable DataFrame operators: rankings and positions, set algebra,
dimension lookups, record binding and user functions."""
