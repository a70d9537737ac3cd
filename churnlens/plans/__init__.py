"""Business jobs as DataFrame plans: features, base table, reports and models."""
