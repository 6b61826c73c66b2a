"""Date and time expressions that use epoch seconds to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.functions.arithmetic import as_column, floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
HOURS_PER_WEEK = WEEK // HOUR

# The start of the first Sunday and of the first Monday of 1970, in epoch seconds.
FIRST_SUNDAY = 3 * DAY
FIRST_MONDAY = 4 * DAY

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_time(text: Column | str) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS` followed by `Z`, `+HH:MM` or `-HH:MM`; return null if invalid."""
    text = as_column(text)
    local_time = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    sign = F.substring(text, 20, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (21, 24))
    abs_offset = hours * HOUR + minutes * MINUTE
    offset = F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.timestamp_seconds(F.unix_seconds(local_time) - offset),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(instant) + seconds)


def days_before(instant: Column | str, days: Column | int) -> Column:
    """Subtract `days` 24-hour periods from a timestamp."""
    return add_seconds(instant, F.lit(days).cast("bigint") * -DAY)


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor_div(F.unix_seconds(instant), DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(instant))


def date_label(epoch_seconds: Column | str) -> Column:
    """Format the UTC date as `YYYY-MM-DD`."""
    return F.date_from_unix_date(floor_div(epoch_seconds, DAY).cast("int")).cast(
        "string"
    )


def time_text(instant: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SSZ`, preserving nulls."""
    seconds = F.unix_seconds(instant)
    hour, minute, second = (
        floor_div(F.pmod(seconds, F.lit(period)), unit)
        for period, unit in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, 1))
    )
    return F.concat(
        date_label(seconds), F.format_string("T%02d:%02d:%02dZ", hour, minute, second)
    )


def monday_week(instant: Column | str) -> Column:
    """Return the sequential UTC week index, with weeks starting on Monday."""
    return floor_div(F.unix_seconds(instant) - FIRST_MONDAY, WEEK)


def week_start_date(week: Column | str) -> Column:
    """Return the start date of a `monday_week` index."""
    return F.date_from_unix_date(
        (as_column(week) * 7 + FIRST_MONDAY // DAY).cast("int")
    )


def year_week(instant: Column | str) -> Column:
    """Return year * 100 + week of year as a cheap grouping key. Format it with `week_label`.

    Weeks start on Monday, and days before a year's first Monday fall in week 0. These are not
    ISO weeks: a week that spans a year boundary is split in two.
    """
    date = utc_date(instant)
    return F.year(date) * 100 + ((F.dayofyear(date) + 6 - F.weekday(date)) / 7).cast(
        "int"
    )


def week_label(week: Column | str) -> Column:
    """Format a `year_week` as `YYYY-Wnn`."""
    return F.format_string("%04d-W%02d", floor_div(week, 100), F.pmod(week, F.lit(100)))


def month_number(instant: Column | str) -> Column:
    """Return the sequential UTC month index. Format it with `month_label`."""
    date = utc_date(instant)
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month: Column | str) -> Column:
    """Format a `month_number` as `YYYY-MM`, preserving nulls."""
    month = as_column(month)
    label = F.format_string(
        "%04d-%02d", floor_div(month, 12), F.pmod(month, F.lit(12)) + 1
    )
    return F.when(month.isNotNull(), label)


def hour_of_week(instant: Column | str, tz: str = "UTC") -> Column:
    """Return the local hour of the week in time zone `tz`, from 0 (Sunday 00:00) to 167."""
    local_seconds = F.unix_seconds(
        instant if tz == "UTC" else F.from_utc_timestamp(instant, tz)
    )
    second_of_week = F.pmod(local_seconds - FIRST_SUNDAY, F.lit(WEEK))
    return (second_of_week / HOUR).cast("int")
