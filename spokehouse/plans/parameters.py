"""Shared parameters for the built-in queries. The clock is fixed so results are reproducible."""

from datetime import datetime

NOW = datetime(2018, 8, 1, 12)
TODAY = NOW.date()

CITY = "New York"
