"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Rows may arrive days late and must still be counted, so no job uses a watermark. Spark's state store holds only
aggregates per station and time window, which do not grow with traffic volume. State that does grow is kept in
date-partitioned tables, and each micro-batch reads only the partitions that it affects.
"""
