"""Record layouts and parsers for each delivery format.

Every function takes a batch or streaming DataFrame with a ``line`` column and preserves its other
columns.
"""
