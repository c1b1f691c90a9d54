"""Structured Streaming jobs over arriving ratings and rating files.

Each job reads a file-source stream, keeps its state in Spark's checkpointed
state store (or in batch-indexed output folders) and writes sinks that are
safe to replay, so a query stopped at any point and started again from its
checkpoint neither loses nor repeats input.
"""
