"""Structured Streaming jobs that incrementally update the tables in a store.

Each ``keep_...`` function returns a stream writer. Start it with any trigger, or pass it to
:func:`~lexitally.streaming.runner.run_available_now`. A stream can be stopped at any time and
restarted on the same store without data loss or double counting.
"""
