"""Incremental jobs that process only new data and can be safely stopped and restarted."""
