"""Read and write Parquet tables, and conform input data to a declared schema."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, monotonically_increasing_id, trim

from tickertone.functions.dates import to_iso_timestamp, parse_stamp, utc_day
from tickertone.functions.numbers import try_cast_number
from tickertone.schemas import INPUT_TABLES, Schema, to_ddl, quoted

Source = str | DataFrame

# Codec for the large tables passed between jobs. It compresses them much better than Spark's default.
COMPRESSION_CODEC = "zstd"


class ValidationResult(NamedTuple):
    """An input split into valid rows and rejected rows. Rejected rows keep their original values."""

    kept: DataFrame
    rejected: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory using its declared schema."""
    return read_table(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(path)


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back. ``compression`` defaults to the session's codec."""
    rows.write.parquet(path, mode="overwrite", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    columns = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*columns).limit(0)


def conform_to_schema(
    rows: DataFrame, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns. Timestamps in date columns become UTC dates; non-finite numbers, null.

    A missing column raises ``ValueError`` unless it is ``optional``, in which case it is filled with nulls.
    """
    return rows.select(*_build_cast_columns(rows, schema, optional).values())


def screen(
    rows: DataFrame,
    schema: Schema,
    required: Sequence[str],
    optional: Collection[str] = (),
    date_format: str | None = None,
) -> ValidationResult:
    """Cast like :func:`conform_to_schema`, rejecting rows where a ``required`` column is null or fails to parse.

    String dates are parsed with ``date_format`` (such as ``dd/MM/yyyy``) if given, and as ISO otherwise.
    """
    columns = _build_cast_columns(rows, schema, optional, date_format)
    is_valid = reduce(and_, (isnotnull(columns[name]) for name in required))
    return ValidationResult(
        rows.filter(is_valid).select(*columns.values()), rows.filter(~is_valid)
    )


def _build_cast_columns(
    rows: DataFrame,
    schema: Schema,
    optional: Collection[str],
    date_format: str | None = None,
) -> dict[str, Column | str]:
    source_types = dict(rows.dtypes)
    if missing_cols := [
        name for name in schema if name not in source_types and name not in optional
    ]:
        raise ValueError(f"The input lacks the columns {missing_cols}.")

    def cast_column(name: str, dtype: str) -> Column | str:
        if name not in source_types:
            return lit(None).cast(dtype).alias(name)
        if source_types[name] == dtype and dtype != "double":
            return name
        if (source_types[name], dtype) == ("string", "date") and date_format:
            return utc_day(
                to_iso_timestamp(trim(name), lit(date_format)), "string"
            ).alias(name)
        if dtype == "date":
            return utc_day(col(name), source_types[name]).alias(name)
        if dtype in ("double", "bigint"):
            return try_cast_number(col(name), source_types[name], dtype).alias(name)
        if (source_types[name], dtype) == ("string", "timestamp_ntz"):
            return parse_stamp(col(name)).alias(name)
        return col(name).cast(dtype)

    return {name: cast_column(name, dtype) for name, dtype in schema.items()}


def with_arrival_order(rows: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` if it is missing, as an ID that increases with row position within each file."""
    return (
        rows
        if id_col in rows.columns
        else rows.withColumn(id_col, monotonically_increasing_id())
    )
