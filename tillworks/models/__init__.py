"""Models trained on sales data and matched records."""
