"""Jobs and analyses exposed as ``(spark, folder)`` functions that process a whole folder of feeds.

A query that wraps a job runs it, including all checks and side outputs, in a fresh warehouse
under the cluster's shared folder and returns the stored output.

Each module has a companion ``*_sql`` module that defines the same results in plain DuckDB SQL.
The library never runs this SQL; the tests use it as an independent reference implementation
to verify the Spark plans.
"""
