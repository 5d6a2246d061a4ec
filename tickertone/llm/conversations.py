"""Splitting conversations into sections of bounded length, so that no task has to hold an entire long conversation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tickertone.operators.lookup import broadcast_if_small
from tickertone.operators.ranking import with_global_row_number
from tickertone.workspace import materialize

SECTION_TURNS = 1024
SECTION_KEYS = ["conversation", "section"]
TURN_ORDER_COLUMNS = ["position", "turn", "role", "text"]


class Sections(NamedTuple):
    """The turns of single-section conversations (``short``) and of multi-section ones (``long``, None if absent).

    Both have the ``SECTION_KEYS`` and ``TURN_ORDER_COLUMNS`` columns, plus the conversation's number of ``sections``.
    The zero-based ``position`` is only set in ``long``. ``conversation`` wraps the id in a struct for null-safe joins.
    """

    short: DataFrame
    long: DataFrame | None


def split_into_sections(
    conversations_df: DataFrame, section_turns: int = SECTION_TURNS
) -> Sections:
    """Assign ``(conv_id, turn, role, text)`` rows to sections, ordering by turn (nulls first), then role and text.

    A null role or text becomes an empty string, and other columns are dropped. Only long conversations are sorted,
    using range partitioning that avoids skew even when a conversation consists entirely of duplicate rows.
    """
    if section_turns < 1:
        raise ValueError("A section has at least one turn.")
    turns_df = conversations_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    single_section_exprs = (
        "*",
        "bigint(NULL) AS position",
        "0L AS section",
        "1L AS sections",
    )
    long_counts_df = materialize(
        turns_df.groupBy("conversation").count().filter(col("count") > section_turns),
        "long-talks",
    )
    if long_counts_df.isEmpty():
        return Sections(turns_df.selectExpr(*single_section_exprs), None)

    long_df = turns_df.join(
        broadcast_if_small(long_counts_df), "conversation"
    ).withColumn("task", spark_partition_id())
    numbered_df, _ = with_global_row_number(long_df, [*turns_df.columns, "task"])
    offsets_df = materialize(
        numbered_df.groupBy("conversation").agg(F.min("row_no").alias("first_no")),
        "talk-starts",
    )
    sectioned_df = numbered_df.join(
        broadcast_if_small(offsets_df), "conversation"
    ).selectExpr(
        *turns_df.columns,
        "row_no - first_no AS position",
        f"(row_no - first_no) div {section_turns} AS section",
        f"(count - 1) div {section_turns} + 1 AS sections",
    )
    return Sections(
        turns_df.join(
            broadcast_if_small(long_counts_df), "conversation", "left_anti"
        ).selectExpr(*single_section_exprs),
        sectioned_df,
    )
