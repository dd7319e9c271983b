"""Built-in queries over a dataset folder. Each takes ``(spark, folder)`` and returns a DataFrame.

A query that wraps a job runs the whole job, writes to a new folder in the cluster's shared storage
and returns the main output table. The ``*_sql`` modules provide independent DuckDB SQL reference
implementations for the tests to compare against.
"""
