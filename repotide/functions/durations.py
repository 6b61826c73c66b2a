"""Lead-time buckets and rules for rounding mean durations to one decimal place."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.functions.arithmetic import as_column, round_div
from repotide.functions.times import HOUR

# Lead-time buckets in ascending order, and their exclusive upper bounds in hours.
BUCKET_LABELS = ("0-4h", "4-12h", "12-24h", "1-3d", "3-7d", "7d+")
BUCKET_LIMITS = (4, 12, 24, 72, 168)


def bucket_index(seconds: Column | str) -> Column:
    """Return a duration's index in `BUCKET_LABELS`. Negative durations fall in the first bucket."""
    seconds = as_column(seconds)
    return sum((seconds >= hours * HOUR).cast("int") for hours in BUCKET_LIMITS)


def bucket_label(index: Column | str) -> Column:
    return F.get(F.lit(list(BUCKET_LABELS)), as_column(index))


def mean_hours(seconds: Column, count: Column) -> Column:
    """Return the mean in hours of `count` durations that sum to `seconds`; null if `count` is 0."""
    return F.try_divide(seconds, count * HOUR)


def mean_tenths(seconds: Column, count: Column) -> Column:
    """Return the mean in whole tenths of an hour, rounding ties toward positive infinity."""
    return round_div(seconds, count * (HOUR // 10))


def report_hours(seconds: Column, count: Column) -> Column:
    """Return mean hours rounded for reports: 0.25 becomes 0.3 and -0.25 becomes -0.2."""
    return mean_tenths(seconds, count) / 10


def digest_hours(seconds: Column, count: Column) -> Column:
    """Return mean hours for run digests, rounding the double half-even to one decimal place.

    `bround` uses the double's shortest decimal representation, so it treats 0.35 as a tie even
    though the stored value is slightly smaller. `format_number` uses the exact binary value.
    """
    formatted = F.call_function(
        "format_number", mean_hours(seconds, count), F.lit("0.0")
    )
    return formatted.cast("double")
