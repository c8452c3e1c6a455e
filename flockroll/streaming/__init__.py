"""Streaming jobs that process a table incrementally as new files arrive.

Each job processes the available data and returns; rerun it to ingest more, or pass
``poll_seconds`` to keep it running. Progress is checkpointed in ``output_dir``, and every micro-batch
is published idempotently, so replays are safe.
"""
