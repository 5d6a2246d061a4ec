"""Infer the types of string columns from a full scan, so an unsampled value can't invalidate a type or be lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lower, trim, when

from tickertone.functions.numbers import parse_decimal
from tickertone.schemas import Schema, quoted

# Lowercase tokens that other tools write for missing or non-finite numbers.
NULL_TOKENS = (
    "",
    "na",
    "n/a",
    "#n/a",
    "<na>",
    "nan",
    "null",
    "none",
    "inf",
    "-inf",
    "infinity",
    "-infinity",
)

_WHOLE, _DECIMAL, _TRUTH, _TEXT = 1, 2, 4, 8
# Maps the bitmask of value types seen in a column to its SQL type. Any other combination falls back to string.
_TYPES = {
    _WHOLE: "bigint",
    _DECIMAL: "double",
    _WHOLE | _DECIMAL: "double",
    _TRUTH: "boolean",
}


def infer_types(df: DataFrame) -> Schema:
    """Infer the narrowest type that fits every value of each string column, in one scan that shuffles a row per task.

    ``NULL_TOKENS`` are ignored, and a column with no other values stays a string. So do dates, and codes that a
    numeric cast would corrupt: integers with a leading zero, like the ticker ``0700``, or wider than 64 bits.
    """
    if not df.columns:
        return {}
    type_masks = df.agg(
        *(bit_or(_classify_value(col(quoted(name)))) for name in df.columns)
    ).first()
    return {
        name: _TYPES.get(mask, "string") for name, mask in zip(df.columns, type_masks)
    }


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast columns using :func:`infer_types`. ``NULL_TOKENS`` become null, except in columns that stay strings."""

    def cast_column(column: Column, data_type: str) -> Column:
        return (
            parse_decimal(column)
            if data_type == "double"
            else column.try_cast(data_type)
        )

    schema = infer_types(df)
    return df.select(
        *(
            cast_column(col(quoted(name)), data_type).alias(name)
            for name, data_type in schema.items()
        )
    )


def _classify_value(column: Column) -> Column:
    text = trim(column)
    is_bigint = text.try_cast("bigint").isNotNull() & ~text.rlike(r"\A[+-]?0\d")
    return (
        when(text.isNull() | lower(text).isin(*NULL_TOKENS), 0)
        .when(text.rlike(r"\A[+-]?\d+\z"), when(is_bigint, _WHOLE).otherwise(_TEXT))
        .when(text.rlike(r"(?i)\A(true|false)\z"), _TRUTH)
        .when(text.rlike(r"\A[+\-.\d]") & parse_decimal(text).isNotNull(), _DECIMAL)
        .otherwise(_TEXT)
    )
