"""Reply graph construction and iterative algorithms on ``(src, dst)`` edge tables.

Each iteration is a salted join followed by an aggregation, so a node with millions of edges is
distributed across many tasks. State is checkpointed to the shared scratch directory between
iterations, and only counts and sums are collected to the driver.
"""
