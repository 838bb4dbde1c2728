"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `timestamp_diff` and `unix_micros` all convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from forewatch.functions.numeric import integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

# Supported unit suffixes for a sampling interval, mapped to seconds.
_STEP_UNITS = {"s": 1, "min": 60, "h": 3600}
_STEP_PATTERN = rf"\A([0-9]{{1,4}})({'|'.join(_STEP_UNITS)})\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch."""
    return integer_divide(
        timestamp.cast("timestamp_ntz") - _epoch(), F.lit(MICROSECOND)
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return _epoch() + F.lit(MICROSECOND) * micros


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Truncate `timestamp` to the start of its `step`-sized bucket, aligned to midnight."""
    micros = to_micros(timestamp)
    return from_micros(micros - F.pmod(micros, F.lit(step // MICROSECOND)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return integer_divide(end - start, F.lit(SECOND))


def step_seconds(text: Column) -> Column:
    """Parse an interval such as `30s`, `1min` or `2h` into seconds; null if malformed or zero."""
    normalized = F.lower(F.trim(text))
    count = F.regexp_extract(normalized, _STEP_PATTERN, 1).try_cast("long")
    units = F.map_from_arrays(
        F.lit(list(_STEP_UNITS)), F.lit(list(_STEP_UNITS.values()))
    )
    return F.when(
        count > 0, count * units[F.regexp_extract(normalized, _STEP_PATTERN, 2)]
    )


def sample_timestamp(
    start: Column, sample_no: Column, seconds_per_step: Column
) -> Column:
    """Return the timestamp of a sample in a fixed-rate recording, or null on overflow."""
    return F.try_add(start, F.try_multiply(F.lit(SECOND) * seconds_per_step, sample_no))
