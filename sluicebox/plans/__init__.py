"""Predefined plans that run the jobs and reports against a directory of recorded tables.

A plan is a function that takes `(spark, data_dir)` and returns a DataFrame. It never modifies the input directory:
jobs write to a scratch location, and the plan reads back and returns their output. Where the result can be
expressed in SQL, the plan has a DuckDB reference query that the tests compare it against.
"""
