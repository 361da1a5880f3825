"""Default parameters for the named queries. Jobs use the current date instead."""

from datetime import UTC, date, datetime

from threadtally.operators.timeline import Cursor

REPORT_DATE = date(2024, 5, 15)
YEAR_END_REPORT_DATE = date(2024, 12, 15)
MATRIX_NAMES = ("Q.X.", "Zuvi", "month", "nobody", "zuvi")
ERASED_NAMES = ("Zuvi",)
READER_TIME_ZONE = "Australia/Sydney"
PAGE_CURSOR = Cursor(datetime(2022, 2, 14, 12, tzinfo=UTC), 202068636000000)

# Models are trained on data before these cutoffs.
FORECAST_START = date(2024, 4, 1)
ANSWER_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
RECOMMENDATION_CUTOFF = datetime(2023, 7, 1, tzinfo=UTC)
