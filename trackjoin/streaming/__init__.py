"""Continuous jobs on Structured Streaming: file-source streams in, tables out.

Every job keeps its progress in a checkpoint folder and can be stopped and
restarted at any point: appends go through Spark's exactly-once file sink or
through per-batch writes that a replay overwrites, and upserts rewrite whole
partitions so replaying a batch yields the same table.
"""
