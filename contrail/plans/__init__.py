"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries only connect input tables to the operators and jobs that implement the logic. A query that
runs a job writes to new scratch locations and reads the output back. If a query can be expressed
in SQL, `sql/` contains a reference statement of the same name, and the tests compare the results.
"""
