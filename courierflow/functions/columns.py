"""Column expressions used across the delivery jobs.

All of them stay inside Catalyst (no Python UDFs), so they fuse into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Local time zone of the markets the calendar features describe.
LOCAL_TZ = "US/Pacific"


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_lower(c: str | Column, floor: float = 0) -> Column:
    """Raise values below ``floor`` to ``floor``; NULL stays NULL and the column type is kept.

    ``greatest(NULL, 0)`` would return 0, which would turn missing values into zeros.
    """
    x = col(c)
    return F.when(x < floor, F.lit(floor)).otherwise(x)


def clip_lower_typed(c: str, dtype: str, floor: float = 0) -> Column:
    return clip_lower(c, floor).cast(dtype).alias(c)


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as double, 0 when ``b`` is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(col(a).cast("double"), col(b).cast("double")), F.lit(0.0))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ value read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch(), col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (floor) of a TIMESTAMP_NTZ value read as UTC."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def from_epoch_micros(us: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col(us).cast("long"), epoch())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as double, fractions kept; both read as UTC instants."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / F.lit(1e6)


def local_time(ts: str | Column, tz: str = LOCAL_TZ, from_tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of a zone-less timestamp that holds ``from_tz`` time."""
    return F.convert_timezone(F.lit(from_tz), F.lit(tz), col(ts))


def fold_of(id_col: str | Column, k: int = 5, seed: int = 42) -> Column:
    """Reproducible fold in ``[0, k)``: first eight hex digits of md5('<seed>:<id>') mod k.

    Depends only on the id, so it does not change with row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(k)).cast("int")


def log1p_safe(c: str | Column) -> Column:
    """ln(1 + x), NULL when x is NULL or not greater than -1."""
    x = col(c).cast("double")
    return F.when(x > -1, F.log1p(x))
