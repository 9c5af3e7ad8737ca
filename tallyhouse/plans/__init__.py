"""Batch jobs.

Each job takes a SparkSession and a `source` of exports, usually a directory, and returns a
DataFrame. Jobs that write output also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory specifies the jobs' results in plain SQL.
"""
