"""Load job inputs from a Parquet table, a CSV file or directory, or a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import Schema
from tickertone.sources.csv import import_csv
from tickertone.sources.files import Location
from tickertone.sources.tables import Source


def open_source(
    spark: SparkSession, source: Source, schema: Schema, multi_line: bool = False
) -> DataFrame:
    """Load a job input without adding missing columns. ``schema`` is only used to parse CSV input."""
    if isinstance(source, DataFrame):
        return source
    if source.endswith((".csv", ".csv.gz")) or Location(spark, source).holds(
        "*.{csv,csv.gz}"
    ):
        return import_csv(spark, source, schema, multi_line)
    return spark.read.parquet(source)
