"""Rollup operators: signed deltas, compaction, additive merge and views."""
