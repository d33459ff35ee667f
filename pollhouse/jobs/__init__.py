"""Batch jobs that load and maintain the warehouse's tables.

Each module defines a job, which takes DataFrames and a warehouse, followed by named queries that
run the job on an input directory and return the data it wrote. Their ``root`` parameter is the
warehouse directory; if omitted, they create an empty warehouse in shared scratch storage.
"""
