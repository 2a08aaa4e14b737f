"""Incremental result updates with Structured Streaming.

Each stream upserts its micro-batches into a `KeyedTable`. Spark's checkpoint tracks the contents of each
batch and replays an incomplete batch after a restart. The upsert is idempotent, so no row is lost or
applied twice. No watermarks are used, so late data is never dropped.
"""
