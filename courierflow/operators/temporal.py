"""Time-zone conversion and calendar features of the order time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.columns import LOCAL_TZ, local_time
from courierflow.sources.tables import require_columns

RUSH_HOURS = [16, 17, 18]  # local hours counted as the evening rush
WEEKEND_DAYS = [5, 6]  # Saturday and Sunday, with Monday as 0


def convert_timezone(df: DataFrame, column: str, out: str | None = None, to_tz: str = LOCAL_TZ,
                     from_tz: str = "UTC") -> DataFrame:
    """Show the zone-less ``from_tz`` times of ``column`` as ``to_tz`` wall-clock times in ``out``.

    The source column is kept, so durations can still be taken between UTC values.
    """
    require_columns(df, [column])
    return df.withColumn(out or f"{column}_local", local_time(column, to_tz, from_tz))


def calendar_features(df: DataFrame, local_column: str, prefix: str = "time_") -> DataFrame:
    """Hour, weekday (Monday 0), month, weekend and rush flags, minute of day and half-hour bucket."""
    require_columns(df, [local_column])
    t = F.col(local_column)
    hour = F.hour(t)
    minute_of_day = hour * 60 + F.minute(t)
    return df.withColumns({
        f"{prefix}hour": hour.cast("int"),
        f"{prefix}day_of_week": F.weekday(t).cast("int"),
        f"{prefix}month": F.month(t).cast("int"),
        f"{prefix}is_weekend": F.coalesce(F.weekday(t).isin(WEEKEND_DAYS).cast("int"), F.lit(0)),
        f"{prefix}is_rush_hour": F.coalesce(hour.isin(RUSH_HOURS).cast("int"), F.lit(0)),
        f"{prefix}minute_of_day": minute_of_day.cast("int"),
        f"{prefix}bucket_48": F.floor(minute_of_day / 30).cast("int"),
    })


def cyclical_encoding(df: DataFrame, hour_col: str = "time_hour", dow_col: str = "time_day_of_week",
                      prefix: str = "time_") -> DataFrame:
    """Sine and cosine of ``2*pi*hour/24`` and ``2*pi*weekday/7``."""
    require_columns(df, [hour_col, dow_col])
    h = F.col(hour_col).cast("double") * F.lit(2 * math.pi / 24)
    w = F.col(dow_col).cast("double") * F.lit(2 * math.pi / 7)
    return df.withColumns({
        f"{prefix}hour_sin": F.sin(h), f"{prefix}hour_cos": F.cos(h),
        f"{prefix}dow_sin": F.sin(w), f"{prefix}dow_cos": F.cos(w),
    })
