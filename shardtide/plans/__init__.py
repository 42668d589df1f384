"""Prebuilt jobs that run on a directory of tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables or keep state
also take a `work_dir`, which defaults to a new scratch directory. Each module has a companion
`_sql` module that defines its jobs' expected output in plain DuckDB SQL.
"""
