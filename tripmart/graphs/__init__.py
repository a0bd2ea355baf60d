"""Iterative graph algorithms built from joins and aggregations over an edge table (`source`, `target`).

Each iteration writes its state to the shared checkpoint directory, which truncates lineage and limits
recomputation after an executor loss to one step. Only scalars, such as convergence metrics, are
collected to the driver.
"""
