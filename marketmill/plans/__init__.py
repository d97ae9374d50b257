"""Scheduled jobs: daily loads, backfills, builds and maintenance."""
