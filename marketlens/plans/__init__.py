"""Cleaning rule sets, stacked reports, runnable jobs and DuckDB statements of their results."""
