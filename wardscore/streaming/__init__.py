"""Structured Streaming jobs that incrementally update stored tables.

A ``start_*_stream`` function takes any stream and returns the running query. A ``stream_*`` job runs that query on
all available data in a folder and returns the stored table. Given the same output folder, both
resume from their checkpoint. Late rows must never be dropped, so none of them sets a watermark.
"""
