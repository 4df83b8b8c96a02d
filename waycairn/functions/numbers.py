"""Rounding and number formatting based on a double's exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, regexp_replace, rint, signum, when

# 2**27 + 1, which splits a double into high and low parts whose products are exact (Dekker, 1971).
_SPLITTER = 134217729.0
# No double has a significant digit beyond this decimal place.
_MAX_DECIMALS = 325


def round_exact(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places (at most 11), applying half-even rounding only to exact ties.

    ``round`` and ``bround`` use the shortest decimal representation, so they treat 0.35 as a tie
    although the stored value is slightly smaller. This recovers the rounding error from scaling and
    uses it to break the tie whenever the scaled value is exactly halfway between two integers.
    """
    scale = 10.0**decimals
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_halfway = F.abs(scaled) % 1.0 == 0.5
    return rint(when(is_halfway, scaled + signum(error) / 4).otherwise(scaled)) / scale


def format_fixed_decimals(value: Column, decimals: int) -> Column:
    """Format with exactly ``decimals`` decimal places. Negative values that round to zero keep their sign."""
    rounded = round_exact(value, decimals) if decimals else rint(value)
    return when(value.isNotNull(), format_string(f"%.{decimals}f", rounded))


def format_plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    text = value.cast("string")
    fixed_point = format_string(f"%.{_MAX_DECIMALS}f", value)
    return when(
        text.contains("E"), regexp_replace(fixed_point, r"(?<=\d)0++$", "")
    ).otherwise(text)
