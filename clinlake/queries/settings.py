"""Default reporting period for the named queries."""

from datetime import date, datetime, timezone

RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()

# Date of the last run in bronze and the log; pages from later runs are landed but not ingested.
LAST_LOGGED_RUN = date(2024, 12, 28)
NEXT_RUN_DATE = date(2024, 12, 29)

YEAR_START = date(2024, 1, 1)
MID_YEAR = date(2024, 7, 1)
YEAR_END = date(2024, 12, 31)

# Default row limit for ranked reports and previews.
REPORT_ROW_LIMIT = 20
