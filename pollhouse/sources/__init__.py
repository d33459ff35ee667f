"""Readers and writers for input tables, stored tables, delimited files and databases."""
