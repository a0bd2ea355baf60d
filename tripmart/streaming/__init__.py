"""Structured Streaming jobs for the live sources.

Records can be weeks late, duplicated or dated years in the future, and none may be dropped, so no
watermark could safely evict state. State that grows with trip volume is therefore kept in tables
partitioned by day, and each micro-batch reads and writes only the affected partitions.
"""
