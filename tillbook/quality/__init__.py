"""Data quality tests, freshness checks, profiling and audits for the sources."""
