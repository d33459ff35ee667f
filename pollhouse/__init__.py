"""Pollhouse: a network-operations warehouse built from Spark jobs."""

__version__ = "0.1.0"
