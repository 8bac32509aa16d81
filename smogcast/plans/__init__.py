"""End-to-end jobs: feature preparation, training recipes, forecasting and serving."""
