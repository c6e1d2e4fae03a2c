"""Analytical queries: each takes a SparkSession and a shop data source and returns a DataFrame."""
