"""Forecast models: pooled boosted trees, per-series trend plus seasonality, tree attributions."""
