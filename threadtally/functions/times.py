"""UTC calendar arithmetic and conversions for the archive's three timestamp formats.

Nothing here depends on the session or host time zone. Months are represented as *month numbers*
(``year * 12 + month - 1``), which are cheap to group by and iterate over, and are formatted as
``yyyy-MM`` labels after aggregation.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The API's timestamp format (RFC 1123), such as "Thu, 29 Feb 2024 12:00:00 GMT".
_TIME_TEXT_PATTERN = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
    r"(\d{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?!0000)\d{4} "
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) (?:GMT|UTC)\z"
)
# Unix epoch seconds as logged by collectors, such as "1709208000.0".
_EPOCH_TEXT_PATTERN = r"\A(\d{1,10})(?:\.\d+)?\z"


def parse_time_text(text: Column | str) -> Column:
    """Parse an RFC 1123 timestamp from the API. Return null for other formats and invalid dates."""
    datetime_text = F.regexp_extract(text, _TIME_TEXT_PATTERN, 1)
    return F.try_to_timestamp(
        F.concat(datetime_text, F.lit("Z")), F.lit("d MMM yyyy HH:mm:ssX")
    )


def parse_epoch_text(text: Column | str) -> Column:
    """Parse epoch seconds into a timestamp, dropping the fraction. Return null if invalid."""
    return F.timestamp_seconds(
        F.regexp_extract(text, _EPOCH_TEXT_PATTERN, 1).try_cast("bigint")
    )


def cursor_text(timestamp: Column | str) -> Column:
    """The zone-less UTC text that a fetcher resumes from, such as ``2024-02-29T12:00:00``."""
    midnight = utc_date(timestamp).cast("timestamp_ntz")
    utc_datetime = F.timestamp_add("SECOND", _second_of_day(timestamp), midnight)
    return F.replace(utc_datetime.cast("string"), F.lit(" "), F.lit("T"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return (_second_of_day(timestamp) / SECONDS_PER_HOUR).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))


def month_number(timestamp: Column | str) -> Column:
    """Return the month number of a timestamp in UTC."""
    day = utc_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_no: Column) -> Column:
    """Return the first day of the month for a month number."""
    return F.make_date(F.floor(month_no / 12), F.pmod(month_no, 12) + 1, F.lit(1))


def format_month_label(month_no: Column) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return F.substring_index(month_start(month_no).cast("string"), "-", 2)


def parse_month_label(label: Column | str) -> Column:
    """Parse a ``yyyy-MM`` label into a month number."""
    year, month = (
        F.substring_index(label, "-", index).cast("int") for index in (1, -1)
    )
    return year * 12 + month - 1


def report_month_number(report_date: date | None) -> int:
    """Return the month number of a report date, defaulting to today in UTC."""
    report_date = report_date or datetime.now(UTC).date()
    return report_date.year * 12 + report_date.month - 1


def timestamp_literal(value: datetime) -> Column:
    """Build a timestamp literal. A naive ``datetime`` is treated as UTC, not as local time."""
    since_epoch = (value if value.tzinfo else value.replace(tzinfo=UTC)) - EPOCH
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def _second_of_day(timestamp: Column | str) -> Column:
    return F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)
