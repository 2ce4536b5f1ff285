"""Multi-step pipelines, from the daily run to the dashboard refresh."""
