"""Readers for readings, landing-folder CSV files and the model-run registry."""
