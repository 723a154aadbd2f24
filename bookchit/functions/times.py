"""Conversions between ledger time (epoch seconds), UTC ``TIMESTAMP_NTZ`` values, dates and report strings.

These use calendar arithmetic only. Spark's standard conversions use the session time zone, which would
make a report depend on the cluster that ran it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_extract,
    split,
    transform,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from bookchit.functions.numbers import floor_div
from bookchit.programme import (
    CALENDAR_BASE_YEAR,
    CALENDAR_DATE_PATTERN,
    DAY,
    HOUR,
    Period,
    to_midnight_epoch,
)

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# English names for report timestamps. An array lookup is faster than Spark's dayname and monthname.
_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds, for timestamp arithmetic."""
    return expr(f"INTERVAL {seconds} SECOND")


def utc_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH) + seconds_interval(1) * epoch


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch, DAY).cast("int"))


def utc_month(epoch: Column) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return trunc(utc_day(epoch), "month")


def utc_hour(epoch: Column) -> Column:
    """Extract the UTC hour of the day (0 to 23) from epoch seconds."""
    return floor_div(pmod(epoch, DAY), HOUR).cast("int")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(19,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def second_floor(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds, rounding down."""
    return floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)


def second_ceiling(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds, rounding up."""
    return -floor_div(-epoch_micros(timestamp), MICROS_PER_SECOND)


def is_in_period(epoch: Column, period: Period) -> Column:
    """Return whether epoch seconds fall in ``period``. The raw column is compared, so Parquet can skip row groups."""
    return (epoch >= to_midnight_epoch(period.start)) & (
        epoch < to_midnight_epoch(period.end)
    )


def format_ctime(epoch: Column, time_zone: str = "UTC") -> Column:
    """Format epoch seconds as a ctime string in ``time_zone``, such as ``Mon Sep  2 08:05:00 2024``."""
    local_ts = utc_timestamp(epoch)
    if time_zone != "UTC":
        local_ts = convert_timezone(lit("UTC"), lit(time_zone), local_ts)
    local_date = local_ts.cast("date")
    time_of_day = concat_ws(
        ":",
        *(lpad(extract(local_ts), 2, "0") for extract in (F.hour, F.minute, F.second)),
    )
    weekday = lit(_WEEKDAYS)[F.weekday(local_date)]
    month = lit(_MONTHS)[F.month(local_date) - 1]
    return concat_ws(
        " ",
        weekday,
        month,
        lpad(F.day(local_date), 2, " "),
        time_of_day,
        F.year(local_date),
    )


def parse_ctime(text: Column, time_zone: str = "UTC") -> Column:
    """Parse :func:`format_ctime` output into a UTC ``TIMESTAMP_NTZ``. Ambiguous times resolve to the earlier instant.

    Returns null for any other format, for invalid dates and for nonexistent local times, such as those in a DST gap.
    """
    pattern = rf"\A(?:{'|'.join(_WEEKDAYS)}) (\w{{3}}) {{1,2}}(\d\d?) (\d\d):(\d\d):([0-5]\d) (\d{{4}})\z"
    month, *numeric_fields = (
        regexp_extract(text, pattern, group) for group in range(1, 7)
    )
    day, hour, minute, second, year = (
        field.try_cast("int") for field in numeric_fields
    )
    month = array_position(lit(_MONTHS), month).cast("int")
    parsed_ts = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    zone = lit(time_zone)
    utc = lit("UTC")

    def to_utc(local_ts: Column) -> Column:
        utc_ts = convert_timezone(zone, utc, local_ts)
        return when(convert_timezone(utc, zone, utc_ts) == local_ts, utc_ts)

    # Bind the timestamp to a lambda variable so that the text is parsed only once.
    return transform(array(parsed_ts), to_utc)[0]


def parse_calendar_date(text: Column) -> Column:
    """Parse an M/D/YY string into a date, returning null for any other format and for invalid dates."""
    parts = split(when(text.rlike(rf"\A{CALENDAR_DATE_PATTERN}\z"), text), "/")
    year = (parts[2].cast("int") + CALENDAR_BASE_YEAR).cast("string")
    return concat(year, lit("-"), parts[0], lit("-"), parts[1]).try_cast("date")
