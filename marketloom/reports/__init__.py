"""Reports on customers, deliveries, sales, geography and baskets."""
