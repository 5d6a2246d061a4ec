"""Read and parse downloaded price CSV files. Each file is one input row, with its own header and no quoted fields."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, ltrim, nullif, split, when

from tickertone.functions.dates import to_iso_timestamp, parse_stamp
from tickertone.functions.numbers import try_cast_number
from tickertone.operators.lookup import broadcast_if_small
from tickertone.schemas import BAR_KEY, BAR_VALUE_FIELDS, BARS, CSV_HEADERS
from tickertone.sources.files import Location

# Maps each bar column to its CSV header name.
BAR_HEADERS = {name: CSV_HEADERS[name] for name in BARS}
US_DATE_FORMAT = "M/d/yyyy"
REJECTION_REASONS = ("bad_width", "no_ticker", "bad_date")
LINE_KEY = {"file_id": "bigint", "line_no": "bigint"}
ACCEPTED_LINES = {**LINE_KEY, **BAR_KEY, **BAR_VALUE_FIELDS}
REJECTED_LINES = {**LINE_KEY, "text": "string", "reason": "string"}

# An ISO date with an optional time and UTC offset. The {} placeholder takes the pattern for the offset's minutes.
_DATE_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d([+-]([01]\d|2[0-3]){})?)?\z"
)
_USUAL_MINUTES = r":[0-5]\d"
_ANY_MINUTES = r"(:?[0-5]\d)?"
_LINES_PER_CHUNK = 4096


def read_ticker_files(spark: SparkSession, tickers: Mapping[str, str]) -> DataFrame:
    """Read price files as ``(file_id, ticker, content)`` from a path-to-ticker mapping. IDs follow mapping order."""
    return _read_files(spark, tickers, "ticker")


def read_local_files(
    spark: SparkSession, date_formats: Mapping[str, str | None]
) -> DataFrame:
    """Read price files as ``(file_id, date_format, content)`` from a mapping of path to date format, if known."""
    return _read_files(spark, date_formats, "date_format")


def _read_files(
    spark: SparkSession, metadata_by_path: Mapping[str, str | None], metadata_col: str
) -> DataFrame:
    paths = [Location(spark, path).qualified_path() for path in metadata_by_path]
    metadata = pa.table(
        {
            "path": paths,
            "file_id": range(len(paths)),
            metadata_col: pa.array(metadata_by_path.values(), pa.string()),
        }
    )
    files = (
        spark.read.format("binaryFile")
        .load(paths)
        .join(broadcast_if_small(spark.createDataFrame(metadata)), "path")
    )
    return files.select(
        "file_id",
        metadata_col,
        ltrim(col("content").cast("string"), lit("\ufeff")).alias("content"),
    )


def parse_lines(files: DataFrame, named: bool = False) -> DataFrame:
    """Parse each non-empty data line into a typed row, with ``text`` and ``reason`` set on rejected lines.

    If ``named`` is true, each file has a ``ticker`` column that overrides any ticker in its lines. Such files come
    from tools other than the standard downloader, so UTC offsets like ``+0530`` and ``-04`` are also accepted.
    """
    lines = _parse_and_validate_fields(
        _split_files(files, *["ticker"] * named).filter("line_no > 1"),
        col("raw_date"),
        named,
    )
    return lines.select(*ACCEPTED_LINES, *_rejection_columns())


def parse_local_lines(files: DataFrame) -> DataFrame:
    """Parse like :func:`parse_lines` using each file's ``date_format``, adding that column and the raw ``date_text``.

    There is no fallback format, because dates like ``01/08/2024`` are ambiguous. Only a file with a null format may
    mix ISO and ``US_DATE_FORMAT`` dates.
    """
    raw_date = col("raw_date")
    date_format = col("date_format")
    iso_timestamp = coalesce(
        to_iso_timestamp(raw_date, coalesce(date_format, lit(US_DATE_FORMAT))),
        when(date_format.isNull(), raw_date),
    )
    lines = _parse_and_validate_fields(
        _split_files(files, "date_format").filter("line_no > 1"), iso_timestamp
    )
    return lines.select(
        *LINE_KEY,
        date_format,
        raw_date.alias("date_text"),
        *BAR_KEY,
        *BAR_VALUE_FIELDS,
        *_rejection_columns(),
    )


def _rejection_columns() -> list[Column]:
    return [expr("IF(reason IS NULL, NULL, text) AS text"), col("reason")]


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NULL").drop("text", "reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(*REJECTED_LINES)


def audit_files(files: DataFrame) -> DataFrame:
    """Count each file's accepted lines, rejections by reason, values coerced to null and missing columns."""
    is_accepted = "line_no > 1 AND reason IS NULL"
    return (
        _parse_and_validate_fields(_split_files(files), col("raw_date"))
        .groupBy("file_id")
        .agg(
            expr("count_if(line_no > 1) AS data_lines"),
            expr(f"count_if({is_accepted}) AS accepted"),
            *(
                expr(f"count_if(line_no > 1 AND reason = '{reason}') AS {reason}")
                for reason in REJECTION_REASONS
            ),
            expr(f"sum(IF({is_accepted}, coerced, 0)) AS coerced"),
            expr("max(absent_columns) AS absent_columns"),
            expr(f"min(IF({is_accepted}, date, NULL)) AS first_date"),
            expr(f"max(IF({is_accepted}, date, NULL)) AS last_date"),
        )
    )


def _split_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode files into their header and non-empty lines, each with the index of every bar column (-1 if missing)."""
    index_exprs = ", ".join(
        f"int(array_position(header, '{header_name}')) - 1"
        for header_name in BAR_HEADERS.values()
    )
    lines = (
        files.select(
            "file_id", *passthrough_cols, split("content", r"\r?\n").alias("lines")
        )
        .withColumn(
            "header", expr("transform(split(lines[0], ','), heading -> trim(heading))")
        )
        .selectExpr(
            "file_id",
            *passthrough_cols,
            "lines",
            "size(header) AS width",
            f"array({index_exprs}) AS places",
        )
        .withColumn("absent_columns", expr("size(filter(places, place -> place < 0))"))
        .selectExpr(
            "file_id",
            *passthrough_cols,
            "width",
            "places",
            "absent_columns",
            "posexplode_outer(lines) AS (line_no, text)",
        )
        .withColumn("line_no", expr("line_no + 1L"))
        .filter("line_no = 1 OR text != ''")
    )
    # Parsing a line costs far more than shuffling it, so repartition first to spread large files across tasks.
    return lines.repartition("file_id", expr(f"line_no DIV {_LINES_PER_CHUNK}"))


def _parse_and_validate_fields(
    lines: DataFrame, iso_timestamp: Column, named: bool = False
) -> DataFrame:
    """Add the typed value and validation columns. ``iso_timestamp`` is the expression for ``raw_date`` as ISO text."""
    raw_cols = {
        f"raw_{name}": expr(f"trim(get(fields, places[{index}]))")
        for index, name in enumerate(BARS)
    }
    date_regex = _DATE_PATTERN.format(_ANY_MINUTES if named else _USUAL_MINUTES)
    typed_cols = {
        "ticker": nullif(col("ticker" if named else "raw_ticker"), lit("")),
        "date": when(
            col("stamp").rlike(date_regex), parse_stamp(col("stamp")).cast("date")
        ),
        **{
            name: try_cast_number(col(f"raw_{name}"), "string", dtype)
            for name, dtype in BAR_VALUE_FIELDS.items()
        },
    }
    validation_cols = {
        "reason": expr("""CASE WHEN size(fields) != width THEN 'bad_width'
                    WHEN ticker IS NULL THEN 'no_ticker'
                    WHEN date IS NULL THEN 'bad_date' END"""),
        "coerced": expr(
            " + ".join(
                f"IF(raw_{name} != '' AND {name} IS NULL, 1, 0)"
                for name in BAR_VALUE_FIELDS
            )
        ),
    }
    raw_df = (
        lines.withColumn("fields", split("text", ","))
        .withColumns(raw_cols)
        .withColumn("stamp", iso_timestamp)
    )
    return raw_df.withColumns(typed_cols).withColumns(validation_cols)
