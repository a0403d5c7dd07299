"""Default reporting period for jobs.

Jobs take their reference time as a parameter so that reports are reproducible. These defaults
describe the close of the 2024 trading year.
"""

from datetime import date, datetime

YEAR_END_CLOSE = datetime(2025, 1, 5)
FRESHNESS_CHECK_TIMES = (YEAR_END_CLOSE, datetime(2025, 1, 10), datetime(2025, 1, 20))
LOAD_FRESHNESS_CHECK_TIME = datetime(2025, 2, 12)

LAST_QUARTER_START = date(2024, 10, 1)
LAST_FOUR_WEEKS_START = date(2024, 12, 4)
NEW_YEAR = date(2025, 1, 1)
