"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark: rows can arrive weeks late, and one pickup dated years ahead would advance
the watermark and drop all subsequent rows. Small aggregates use Spark's state store. Unbounded
results use the target table as their state: each batch is merged into the affected partitions.
"""
