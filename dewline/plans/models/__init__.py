"""Models for baselines, seasonality, clustering, forecasting and rain classification."""
