"""Incremental table updates from streams, with exactly-once semantics per micro-batch."""
