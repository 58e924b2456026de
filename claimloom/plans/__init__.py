"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query binds one job or report to the tables in the folder (see the README) and to the dates in ``inputs``.
Jobs write to a new scratch folder under ``spark.checkpoint.dir``, and the query returns the output read
back from there. The accompanying ``<name>.sql`` defines a query's expected result in DuckDB SQL for the tests.
"""
