"""Every job and report, exposed as a function that takes `(spark, data_dir)` and returns a DataFrame.

Each query reads the raw inputs in the data directory and builds only what it needs. Queries that write tables use
their own scratch warehouse, so they never depend on each other or touch a real warehouse.

Where the result can be expressed in SQL, the query is followed by a constant with the equivalent DuckDB SQL. It is
written independently of the Spark code, and the tests compare the two.
"""
