"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``. The caller sets a trigger
and a checkpoint location, which must stay paired with the job's tables for their lifetime. Writes
are idempotent per batch ID, so a restart neither loses nor duplicates rows.

No job sets a watermark by default, because orders can arrive months late and must still be counted.
"""
