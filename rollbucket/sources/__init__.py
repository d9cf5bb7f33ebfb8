"""Inputs: the hourly archive, the change feed and the typed event table."""
