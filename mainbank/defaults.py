"""Default reporting dates for the named queries."""

from datetime import date

from mainbank.periods import month_range

RUN_DATE = date(2024, 2, 4)
"""The run date of the latest monthly close."""

PERIOD = date(2024, 1, 1)
"""The month scored by the latest close."""

OPEN_PERIOD = date(2024, 2, 1)
"""The month that has data but has not been closed yet."""

FIRST_MONTH = date(2023, 6, 1)
"""The first month that has data."""

HISTORY_PERIODS = month_range(date(2023, 8, 1), PERIOD)
"""The closed months that have a full transaction window."""
