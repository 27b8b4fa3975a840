"""Reusable DataFrame transformations. Grouped operations stay parallel under heavy data skew."""
