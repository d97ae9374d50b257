"""Structured Streaming jobs that keep stored tables up to date as documents arrive.

Documents can be redelivered months late, so no job sets a watermark: results are independent of
arrival order, micro-batch boundaries and restarts. Each job stores its checkpoint next to its
tables and labels every write with its micro-batch, so replays after a restart are idempotent.
"""
