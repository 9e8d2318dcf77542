"""Cutoff dates that separate historical data from new deliveries in the incremental queries."""

from datetime import date

MID_YEAR = date(2023, 8, 1)
LAST_QUARTER = date(2023, 11, 1)
