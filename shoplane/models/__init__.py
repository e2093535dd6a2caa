"""MLlib models: user clusters, product recommendations, delivery time, sales forecast."""
