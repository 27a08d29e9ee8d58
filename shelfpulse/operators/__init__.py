"""Reusable DataFrame transformations.

All are designed for skewed data, where a single key may account for a large share of the rows.
"""
