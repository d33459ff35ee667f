"""Structured Streaming jobs. Each resumes from its checkpoint without lost or duplicate output.

State is keyed by entity *and* time, never by node or tenant alone, so that a hot key is spread
across all state store partitions. The named queries replay a stored table through a job.
"""
