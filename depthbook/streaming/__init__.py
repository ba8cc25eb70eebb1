"""Structured Streaming forms of the book rebuild, the lake writer and feed metrics.

Stream jobs write to Parquet file sinks, whose commit log gives exactly-once
output across stops and restarts from the checkpoint folder.
"""
