"""Warehouse models as DataFrame transformations: staging, enrichment and marts."""
