"""Iterative graph algorithms.

Iterations are materialised in scratch storage, which truncates lineage and survives executor loss.
No step collects a node's adjacency list, so even a hub with a third of all edges is not a
bottleneck.
"""
