"""Reusable DataFrame transformations, parameterized by columns, patterns and rules."""
