"""Numeric parsing for untrusted input. Values that are not finite numbers become null, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, regexp_replace, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above every number, so it would count as a price rise."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal string, with optional sign and exponent, as a double."""
    value = text.try_cast("double")
    # The cast alone would also accept "1d", "2.5f" and hexadecimal numbers.
    return when(
        (value > -math.inf) & (value < math.inf) & ~text.rlike("[^0-9.eE +-]"), value
    )


def parse_whole(text: Column) -> Column:
    """Parse a decimal string that represents an exact 64-bit integer, such as ``310``, ``310.0`` or ``3.1e2``."""
    rounded = text.try_cast("decimal(19, 0)").try_cast("bigint")
    # A double is only precise to 15 digits, so check that rounding preserves the significant digits instead.
    significant_digits = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    return (
        when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))
        .when(
            parse_decimal(text) != 0,
            when(
                btrim(rounded.cast("string"), lit("-0")) == significant_digits, rounded
            ),
        )
        .when(text.rlike(r"\A *[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)? *\z"), 0)
    )


def try_cast_number(
    value: Column, source_type: str, target_type: str = "double"
) -> Column:
    """Cast a column of SQL type ``source_type`` to ``double`` or ``bigint``, returning null for invalid values."""
    if source_type == "string":
        return parse_decimal(value) if target_type == "double" else parse_whole(value)
    if target_type == "double":
        return finite_or_null(
            value if source_type == "double" else value.cast("double")
        )
    return when(value.try_cast("bigint") == value, value.try_cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, treating a denominator of 0 as 1."""
    return numerator / when(denominator == 0, 1).otherwise(denominator)


def huber_loss(error: Column, delta: float = 1.0) -> Column:
    """Compute the Huber loss: quadratic for absolute errors up to ``delta``, and linear beyond it."""
    abs_error = F.abs(error)
    return when(abs_error <= delta, error * error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )
