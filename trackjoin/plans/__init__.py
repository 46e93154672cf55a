"""Ready-made jobs over a folder of fix, zone, line and interval tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` (``fixes``, ``fixes_b``, ``point_lines``, ``zones``,
``intervals``, one Parquet file each) and returns a lazy result.
"""
