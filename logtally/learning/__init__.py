"""Models trained on the logs: bots, returns, segments, volume, anomalies and URI templates."""
