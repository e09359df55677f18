"""Batch jobs.

Every job takes a SparkSession and ``data_dir``, a directory of Parquet tables or a warehouse, and
returns a DataFrame. Jobs that write also take ``warehouse_dir``: they update the warehouse at that
path, or initialize one as a copy of ``data_dir``. If it is omitted, the job performs a dry run on a
copy in the shared scratch directory.
"""
