"""Structured Streaming jobs over the status stream and the raw feeds.

Every stream checkpoints its progress.  Sinks are written per micro-batch into
a folder named after the batch id and replaced if the batch is replayed, so a
stop and restart neither loses nor repeats output.
"""
