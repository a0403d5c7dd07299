"""Reports on sales, products, customers and supplies, computed from the staged tables."""
