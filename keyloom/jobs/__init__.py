"""Jobs and queries, grouped by domain.

A function named ``run_*`` is a job: it takes input, output and checkpoint locations, and can be
run from the command line. A function with the signature ``(spark, data_dir)`` is a query: it
applies an operator or a job to the tables in a data directory and returns the result.

Each package's ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
