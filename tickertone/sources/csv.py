"""Read and write CSV files with a header row, in the RFC 4180 dialect used by spreadsheets and pandas."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv

from tickertone.functions.dates import parse_stamp
from tickertone.functions.numbers import parse_decimal, parse_whole
from tickertone.schemas import Schema, to_ddl, quoted
from tickertone.sources.csv_records import read_records
from tickertone.sources.inference import with_inferred_types

# Quotes are escaped only by doubling; by default, backslash and NUL would be treated as special characters.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Alternative header names that a column may have in exchanged files.
_HEADER_ALIASES = {"date": "bar_stamp", "channel": "subreddit", "ts": "timestamp"}

_PARSERS = {
    "string": lambda text: text,
    "double": parse_decimal,
    "bigint": parse_whole,
    "timestamp_ntz": parse_stamp,
    "date": lambda text: parse_stamp(text).cast("date"),
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV files, overwriting ``output_dir``.

    Strings are preserved exactly, except that nulls and empty strings both become an empty field. Timestamps are
    truncated to seconds.
    """
    df.write.options(
        **_DIALECT,
        timestampNTZFormat=_TIME_FORMAT,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(output_dir, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    filled: Sequence[str] = (),
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on malformed input. Without a schema, types are inferred.

    Empty fields are read as null, except in the non-nullable string columns listed in ``filled``. Fields may span
    lines, so each file is read by a single task, just as it was written by one.
    """
    # An explicit line separator stops the parser from normalising line breaks inside quoted fields.
    reader = spark.read.options(
        **_DIALECT, timestampNTZFormat=_TIME_FORMAT, multiLine=True, lineSep="\n"
    )
    schema_options = (
        {"inferSchema": True}
        if schema is None
        else {"schema": to_ddl(schema), "enforceSchema": False}
    )
    return reader.csv(path, mode="FAILFAST", **schema_options).fillna("", list(filled))


def read_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the header names of a CSV file or directory, exactly as written."""
    return spark.read.options(**_DIALECT).csv(path).columns


def import_csv(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = False
) -> DataFrame:
    """Read the columns of ``schema`` that are present in an external CSV file, in any order.

    Headers are matched case-insensitively, treating spaces as underscores (``Stock Splits``). Timestamps and dates
    are converted to UTC. Unparseable values become null. All files in a directory must have the same header, and
    each record may end in LF or CRLF. With ``multi_line``, quoted fields may contain line breaks and are preserved
    exactly. In both modes, large files are read in parallel.
    """
    if multi_line:
        raw_df = _parse_records(read_records(spark, path))
    else:
        raw_df = spark.read.options(**_DIALECT).csv(path, enforceSchema=False)
    raw_columns = {
        header.strip().lower().replace(" ", "_"): col(quoted(header))
        for header in raw_df.columns
    }
    columns: list[Column] = []
    for name, data_type in schema.items():
        if header := next(
            (
                header
                for header in (name, _HEADER_ALIASES.get(name))
                if header in raw_columns
            ),
            None,
        ):
            columns.append(_PARSERS[data_type](raw_columns[header]).alias(name))
    return raw_df.select(*columns)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with an unknown schema, keeping every named column and inferring its type.

    Records are split as in a multi-line :func:`import_csv`, so both reading and type inference run in parallel.
    """
    return with_inferred_types(_parse_records(read_records(spark, path)))


def _parse_records(records_df: DataFrame) -> DataFrame:
    """Parse records into one string column per header name. For duplicate names, the first column is kept."""
    header_rows = (
        records_df.where("record_no = 0")
        .groupBy("record")
        .agg(F.min("file").alias("file"))
        .take(2)
    )
    if len(header_rows) > 1:
        raise ValueError(
            f"{header_rows[0].file} and {header_rows[1].file} have different headers; import them one by one."
        )
    headers = next(csv.reader([row.record for row in header_rows]), [])
    schema_ddl = ", ".join(f"_{index} string" for index in range(max(len(headers), 1)))
    # An explicit line separator stops the parser from normalising line breaks inside quoted fields.
    fields = from_csv("record", schema_ddl, {**_DIALECT, "lineSep": "\n"}).alias(
        "fields"
    )
    columns = (
        col(f"fields._{headers.index(name)}").alias(name)
        for name in dict.fromkeys(headers)
        if name
    )
    return (
        records_df.where("record_no > 0 AND record != ''")
        .select(fields)
        .select(*columns)
    )
