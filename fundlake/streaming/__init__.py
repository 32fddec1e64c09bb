"""Incremental loading: file streams of landed data and the daily incremental load."""
