"""A PySpark data warehouse for taxi trips: ingestion, modelling, data quality, reporting and streaming."""

__version__ = "0.1.0"
