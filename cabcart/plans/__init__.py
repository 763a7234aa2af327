"""Reports that read tables without modifying them.

Each report is a function from DataFrames to a DataFrame. A matching ``(spark, data_dir)`` entry
point runs it on a directory of Parquet tables with its default parameters.
"""
