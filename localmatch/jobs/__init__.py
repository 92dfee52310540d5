"""Runnable jobs: each reads the marketplace tables under a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir)``. Jobs that must
persist results (rankings, snapshots, models) write them under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
