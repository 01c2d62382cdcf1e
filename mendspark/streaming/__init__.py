"""Structured Streaming versions of the incremental jobs (dedup, readiness, settlements, follow-up, changes)."""
