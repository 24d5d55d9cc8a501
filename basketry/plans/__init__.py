"""Runnable jobs: each takes a SparkSession and a folder of shop tables and returns a DataFrame."""
