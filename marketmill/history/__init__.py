"""Tables maintained across runs: snapshots, current-state tables and incremental models."""
