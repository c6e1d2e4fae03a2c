"""Predictions, segments and forecasts, each saved with a quality report."""
