"""Models fitted to sensor readings: baselines, clustering, fault risk and forecasting."""
