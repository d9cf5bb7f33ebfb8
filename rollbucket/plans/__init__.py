"""Rollup definitions, stored state and the preset rollups."""
