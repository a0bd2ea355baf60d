"""Data quality checks, audits of rows dropped in staging, and monitors for upstream changes."""
