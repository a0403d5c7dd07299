"""Data models: staging tables, enriched items, the order fact and the customer dimension."""
