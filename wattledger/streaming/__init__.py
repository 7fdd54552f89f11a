"""Structured Streaming jobs that incrementally update warehouse tables.

Readings can arrive months late and queues can redeliver after days, yet no record may be dropped
or double-counted. No watermark could therefore bound Spark's state store, so these jobs keep
their state in the tables they maintain. Each micro-batch reads those tables filtered to its own
time ranges or contracts. Writes are append-only: new rows, and new versions of updated rows.
"""
