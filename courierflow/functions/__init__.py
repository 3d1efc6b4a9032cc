"""Column expressions shared by the operators."""

from courierflow.functions.columns import (
    clip_lower,
    epoch_micros,
    epoch_seconds,
    fold_of,
    local_time,
    safe_ratio,
    seconds_between,
)
