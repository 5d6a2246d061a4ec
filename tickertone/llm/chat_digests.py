"""Per-conversation summaries of repair and formatting output, with digests for comparing runs."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    max_by,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tickertone.llm.chat_template import ChatTemplate
from tickertone.llm.repair import COUNT_COLUMNS


def repair_digests(repaired_df: DataFrame) -> DataFrame:
    """Return each repaired conversation's counts, audit trail and the SHA-256 of its ``role:text`` lines.

    Partial digests can't be merged, so the sections of a long conversation are streamed through one task in batches.
    Single-section conversations are hashed before the shuffle.
    """
    lines = expr(
        "array_join(transform(turns, turn -> concat('\\n', turn.role, ':', turn.text)), '')"
    )
    lines_or_digest = when(col("sections") > 1, lines).otherwise(
        sha2(substr(lines, lit(2)), 256)
    )
    sections_df = repaired_df.select(
        "conv_id",
        "section",
        "sections",
        *COUNT_COLUMNS,
        "audit",
        lines_or_digest.alias("digest"),
    )

    def compute_running_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher, offset = hashlib.sha256(), 1
        for batch in batches:
            digests = batch["digest"].view(pa.binary()).to_pylist()
            for i, (section, num_sections) in enumerate(
                zip(batch["section"].to_pylist(), batch["sections"].to_pylist())
            ):
                if num_sections > 1:
                    if section == 0:
                        hasher, offset = hashlib.sha256(), 1
                    hasher.update(digests[i][offset:])
                    digests[i], offset = hasher.hexdigest(), 0 if digests[i] else offset
            yield batch.set_column(
                batch.num_columns - 1, "digest", pa.array(digests, pa.string())
            )

    sorted_df = sections_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    final_digest = max_by("digest", "section").alias("repaired_sha256")
    audit = _concat_ordered("audit", "section").alias("audit")
    return (
        sorted_df.mapInArrow(compute_running_digests, sections_df.schema)
        .groupBy("conv_id")
        .agg(*totals, audit, final_digest)
    )


def format_digests(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each conversation's windows and summarise its turns and loss-span text, counting repeated turns once.

    ``turns_sha256`` hashes each role and each text followed by a newline. Built-in functions can't hash incrementally,
    so unlike formatting, this aggregates a multi-section conversation in a single task.
    """
    turns = F.slice(
        template.read_turns(col("text")), col("repeated") + 1, octet_length("text")
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join(template.read_spans(col("text"), col("loss_spans")), "")
    parsed_df = windows_df.withColumns({"turns": turns, "loss": loss_text}).withColumn(
        "lines", array_join(lines, "")
    )
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
    }
    digest_sources = {"turns_sha256": "lines", "loss_sha256": "loss"}

    def hash_where(condition: str, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr(f"IF({condition}, sha2({name}, 256), {name})")
                for name in digest_sources
            }
        )

    sections_df = parsed_df.groupBy("conv_id", "section", "sections").agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        *(
            _concat_ordered(text_col, "window").alias(name)
            for name, text_col in digest_sources.items()
        ),
    )
    by_conversation = hash_where("sections = 1", sections_df).groupBy(
        "conv_id", "sections"
    )
    by_conversation = by_conversation.agg(
        *(F.sum(c).alias(c) for c in counts),
        *(_concat_ordered(c, "section").alias(c) for c in digest_sources),
    )
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    return hash_where("sections > 1", by_conversation).select(*columns)


def _concat_ordered(text_col: str, order_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )
