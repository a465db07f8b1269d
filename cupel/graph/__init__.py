"""Payment graph algorithms. Addresses are nodes, and edge DataFrames have `source` and `target` columns.

Every algorithm is a series of joins and aggregations. State is checkpointed to the shared directory between
iterations, and the edges of high-degree addresses are distributed across several tasks to reduce skew.
"""
