"""Outputs: result tables, keyed upserts, per-batch change tables and grouped delivery."""
