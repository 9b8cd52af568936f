"""Batch jobs.

Every job takes a SparkSession and ``data_dir``, the directory of the input tables, and returns a
DataFrame. Jobs that also write objects or tables take ``out_dir`` and finish writing before they
return. If ``out_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
