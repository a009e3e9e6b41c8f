"""Batch jobs. Each takes a SparkSession and a location, writes any output and returns its result as a DataFrame."""
