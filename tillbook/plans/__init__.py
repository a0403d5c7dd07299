"""Orchestrate multi-model runs: as views, as materialized tables, or gated by source tests."""
