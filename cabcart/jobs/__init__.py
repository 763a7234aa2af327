"""Batch jobs that load, repair and export stored tables.

Each job takes its inputs and target as parameters. The ``(spark, data_dir)`` entry points run a
job on a directory of Parquet tables, write to a new workspace directory, and return the written
data.
"""
