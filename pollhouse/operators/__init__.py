"""Reusable, skew-resistant DataFrame operators that keep a hot key from stalling a job."""
