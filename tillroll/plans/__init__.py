"""Batch jobs, organized by subject area.

In each package, the modules transform DataFrames or tables, and `queries` runs them against a data directory. Each
`.sql` file is the DuckDB reference implementation of the query with the same name; the tests compare their results.
"""
