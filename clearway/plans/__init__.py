"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write data also take an output directory, which defaults to scratch space. Each ``*_sql`` module
holds the DuckDB reference queries for its sibling module; the tests compare their results.
"""
