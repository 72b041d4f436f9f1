"""Derived features, training target and alert columns for remaining useful life (RUL)."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, least, lit, when

from kerfwise.domain import WARNING_MINUTES, WEAR_LIMIT


def derive_measurements() -> dict[str, Column]:
    """Derive the temperature difference and a power proxy, both of which increase with tool wear."""
    return {
        "temp_diff": col("process_temp_k") - col("air_temp_k"),
        "power": col("speed_rpm") * col("torque_nm"),
    }


def clip_at_zero(minutes: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, preserve nulls so unknown RUL is not reported as zero."""
    return when(minutes <= 0, 0.0).otherwise(minutes)


def remaining_life(wear: Column, wear_limit: float = WEAR_LIMIT) -> Column:
    """Return the minutes remaining until a tool reaches its wear limit."""
    return clip_at_zero(wear_limit - wear)


def build_life_alert(
    prediction: Column,
    wear_limit: float = WEAR_LIMIT,
    warn_below: float = WARNING_MINUTES,
) -> dict[str, Column]:
    """Build the operator-facing columns for a RUL prediction. The warning uses the unrounded value."""
    rul = bround(clip_at_zero(prediction), 2)
    return {
        "rul": rul,
        "warning": prediction < warn_below,
        "life_fraction": least(lit(1.0), rul / wear_limit),
    }
