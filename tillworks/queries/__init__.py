"""Predefined jobs over a folder of Parquet tables. Each is a function that takes (spark, data_dir)."""
