"""User-facing jobs: functions that take a SparkSession and an input location and return a DataFrame.

Jobs that write tables or reports take an `out_dir`, which defaults to a new directory under the
session's shared directory. Each `*_sql` module reimplements the results of its sibling module in DuckDB SQL,
independently of the Spark code, and the tests compare the two.
"""
