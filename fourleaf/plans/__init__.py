"""Spark jobs, organised by domain.

Each job is a function that takes (spark, data_dir) and returns a DataFrame, defined alongside the
transformations it uses. Jobs that write files take an `out_dir`, which must not already contain
those files and defaults to a new directory under `spark.checkpoint.dir`.
"""
