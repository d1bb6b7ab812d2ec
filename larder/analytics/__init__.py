"""Reports on orders, items and the product catalog. All accept either Silver or Gold tables."""
