"""Structured Streaming jobs over feed files that arrive day by day.

Every job reads a folder of feed files as a file stream and runs until the
files present have been processed (``availableNow``), so one call is one
catch-up run; the next call restarts from the checkpoint. Jobs that keep
tables exact under late and repeated reports write from ``foreachBatch``
into stores whose writes are keyed by the micro-batch id, so a replayed
batch rewrites the same data and never counts a row twice.
"""
