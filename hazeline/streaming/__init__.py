"""Streaming queries that update tables incrementally as data arrives.

None uses a watermark, because backfills and corrections can arrive years late and must still be applied. Each
writes with an idempotent merge, so the result doesn't depend on arrival order, micro-batch boundaries or replays.
"""
