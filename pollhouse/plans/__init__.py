"""Read-only report and audit queries over the input tables.

Each named query loads tables from an input directory and passes them to the transformation defined
above it, which accepts any DataFrames with the declared columns.
"""
