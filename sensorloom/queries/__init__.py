"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory contains one Parquet table, `<name>.parquet`, for each input in
`schemas.TABLE_SCHEMAS` that a job needs. Jobs that write output use a new scratch directory and
return the written data. To persist it, call the underlying function with your own output path.

Each `_SQL` constant defines a job's expected result in plain DuckDB SQL over the same tables. The
tests use it as the reference implementation; the jobs never execute it.
"""
