"""Predefined queries. Each takes a SparkSession and the raw data directory and returns a flat DataFrame.

Queries that wrap a job run it end to end against a new warehouse in the shared scratch directory
and read their results from its output tables. To maintain persistent tables, call the jobs in
``waycairn.plans`` and ``waycairn.streaming`` directly.
"""
