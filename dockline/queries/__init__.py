"""Predefined queries over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` contains one
``<table>.parquet`` per input table. Queries that write output use their own scratch folder.
"""
