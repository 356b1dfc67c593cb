"""Whole jobs as functions of (spark, tables_dir), one module per domain; sql/ states their results."""
