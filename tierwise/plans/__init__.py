"""End-to-end jobs: each builds a result from the operational tables."""
