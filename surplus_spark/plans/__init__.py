"""Runnable jobs: each takes ``(spark, root)`` - a session and the folder that
holds the Parquet tables - and returns the job's result DataFrame.

Where SQL can state what a job returns, its jobs module also holds a
top-level ``<JOB>_SQL`` constant: DuckDB SQL over the same tables registered
as views under their names.  The tests run both and compare.
"""
