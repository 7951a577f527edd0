"""Models trained on bar data: forecasts, clusters, risk factors and anomaly scores."""
