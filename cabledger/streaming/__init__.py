"""Structured Streaming jobs that incrementally update tables as trips and fares arrive.

Each ``start_`` function takes streams of uncleaned feed rows, such as those from ``watch_feed``,
and an output folder dedicated to that job. Without an ``interval``, the job processes the
available data and stops; restarted on the same folder, it resumes from its checkpoint. The
matching ``read_`` function returns the current state of the table.

Rows can arrive months late, so no job uses a watermark or drops late data. State that would grow
with every row is kept in Parquet tables rather than in the executors' state stores.
"""
