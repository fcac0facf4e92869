"""Data products, one per package.

Each package's modules transform DataFrames independently of their source. Its ``jobs`` module
connects them to a data directory: every job is called as ``job(spark, data_dir)``.
"""
