"""Incremental jobs: stream-fed payment totals and lead fact rows."""
