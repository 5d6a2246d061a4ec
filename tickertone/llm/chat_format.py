"""Formatting conversations as training windows under a token budget. Only built-in Spark functions are used."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    zeroifnull,
)

from tickertone.llm.chat_template import ChatTemplate
from tickertone.llm.conversations import (
    SECTION_KEYS,
    SECTION_TURNS,
    TURN_ORDER_COLUMNS,
    split_into_sections,
)
from tickertone.llm.rows import salted_left_join

# One token each for the opening marker, the role and the closing marker.
TURN_OVERHEAD_TOKENS = 3


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


@dataclass(frozen=True)
class WindowBudget:
    """A window's token limit, its limits on repeated history, and the function used to count tokens."""

    tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 256
    count: Callable[[Column], Column] = count_words


def format_chats(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into one row per window, sequenced by ``section, window``.

    Whole turns are packed greedily up to the budget. Each window starts with the conversation's initial system turn,
    if any, followed by as much history as the budget allows; ``repeated`` is the number of leading turns that already
    appeared in an earlier window. ``loss_spans`` are the character offsets in ``text`` of the remaining assistant
    turns, so each is a training target exactly once. Turns are never truncated: an oversized turn gets its own window,
    flagged ``over_budget``. A new window starts every ``section_turns`` turns to parallelise long conversations.

    Null turn numbers sort first, and ties are broken by role and text. A null role or text is treated as empty, and
    null ids form one conversation. Duplicate rows are kept as separate turns. Other columns are ignored, and empty
    input returns no rows. The text of a single-section conversation is shuffled only once.
    """
    if budget.tokens < 1 or min(budget.history_turns, budget.history_tokens) < 0:
        raise ValueError(
            "A window needs a positive budget, and its history can't be negative."
        )
    turns_df, long_df = split_into_sections(conversations_df, section_turns)
    if long_df is not None:
        turns_df = turns_df.unionByName(
            _with_context_turns(long_df, section_turns, budget.history_turns)
        )
    # Spark optimises a constant section out of downstream keys, and would then not reuse a partitioning that has it.
    partitioned_df = turns_df.select("conversation.conv_id", "*").repartition(
        "conv_id", *["section"] * (long_df is not None)
    )
    windows_df = _choose_windows(
        _render_sections(partitioned_df, template, budget, section_turns), budget
    )

    start_sql = (
        "int(system_chars + turn.chars_before - body[0].chars_before + turn.head_chars)"
    )
    targets_sql = "filter(body, (turn, n) -> n >= history AND turn.role = 'assistant')"
    return windows_df.selectExpr(
        "*",
        "concat(system, body) AS shown",
        "length(nvl(get(system, 0).formatted, '')) AS system_chars",
        "aggregate(concat(system.tokens, body.tokens), 0L, (total, more) -> total + more) AS tokens",
    ).selectExpr(
        "conv_id",
        "section",
        "sections",
        "window",
        "array_join(shown.formatted, '') AS text",
        f"transform({targets_sql}, turn -> struct({start_sql} AS start, {start_sql} + turn.text_chars AS end)) AS loss_spans",
        "history + IF(section = 0 AND window = 0, 0, size(system)) AS repeated",
        "tokens",
        f"tokens > {budget.tokens} AS over_budget",
    )


def _with_context_turns(
    turns_df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Copy the system turn and the preceding history turns into each later section of a long conversation."""
    target_sections_sql = f"explode(sequence(section, least((position + {history_turns}) div {section_turns}, sections - 1)))"
    system_df = turns_df.filter("position = 0 AND role = 'system'").drop("section")
    # Sections whose history doesn't already include the first turn.
    missing_system_df = turns_df.filter(
        f"position % {section_turns} = 0 AND position > {history_turns}"
    ).select(SECTION_KEYS)
    system_copies_df = salted_left_join(
        missing_system_df, system_df, "conversation", ["section"]
    ).filter("position IS NOT NULL")
    return turns_df.withColumn("section", expr(target_sections_sql)).unionByName(
        system_copies_df
    )


def _render_sections(
    turns_df: DataFrame,
    template: ChatTemplate,
    budget: WindowBudget,
    section_turns: int,
) -> DataFrame:
    """Return one row per section with its formatted ``turns`` and prefix sums. The first ``carried`` are context."""
    group_keys = ["conv_id", "section", "sections"]
    preceding_rows = (
        Window.partitionBy(group_keys)
        .orderBy(TURN_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_columns = {
        "formatted": concat("head", "escaped", lit(template.tail)),
        "head_chars": length("head"),
        "text_chars": length("escaped"),
        "tokens": greatest(budget.count(col("escaped")), lit(0)) + TURN_OVERHEAD_TOKENS,
    }
    prefix_sums = {
        "tokens_before": zeroifnull(F.sum("tokens").over(preceding_rows)),
        "chars_before": zeroifnull(
            F.sum(expr("head_chars + text_chars") + len(template.tail)).over(
                preceding_rows
            )
        ),
    }
    return (
        turns_df.withColumns(
            {
                "head": template.head(col("role")),
                "escaped": template.escape(col("text")),
            }
        )
        .withColumns(turn_columns)
        .withColumns(prefix_sums)
        .groupBy(group_keys)
        .agg(
            sort_array(collect_list(struct(*prefix_sums, *turn_columns, "role"))).alias(
                "turns"
            ),
            expr(f"int(count_if(position < section * {section_turns})) AS carried"),
            expr(
                "int(bool_or(tokens_before = 0 AND nvl(position, 0) = 0 AND role = 'system')) AS pinned"
            ),
        )
    )


def _choose_windows(sections_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window with its ``system`` turn and ``body``, whose first ``history`` turns are repeats.

    ``sums[i]`` is the number of tokens before turn i, so the size of any span takes a single subtraction.
    """
    available_tokens_sql = f"{budget.tokens} - sums[pinned]"

    def build_span_sql(turn: str) -> str:
        fits_budget_sql = f"sums[{turn}] - sums[h] <= {budget.history_tokens} AND get(sums, {turn} + 1) - sums[h] <= {available_tokens_sql}"
        valid_starts_sql = f"filter(sequence(greatest({turn} - {budget.history_turns}, pinned), {turn}), h -> {fits_budget_sql})"
        return f"array(struct(nvl(array_min({valid_starts_sql}), {turn}) AS first, {turn} AS fresh))"

    spans_sql = f"""aggregate(
        filter(sequence(0, size(turns) - 1), n -> n > start),
        CAST({build_span_sql("start")} AS array<struct<first: int, fresh: int>>),
        (spans, n) -> IF(sums[n + 1] - sums[element_at(spans, -1).first] <= {available_tokens_sql},
                         spans, spans || {build_span_sql("n")}))"""
    body_sql = "slice(turns, span.first + 1, nvl(get(spans, n + 1).fresh, size(turns)) - span.first)"
    window_sql = (
        f"struct(n AS window, span.fresh - span.first AS history, {body_sql} AS body)"
    )
    return (
        sections_df.withColumn(
            "sums",
            expr(
                "array(0L) || transform(turns, turn -> turn.tokens_before + turn.tokens)"
            ),
        )
        .withColumn("start", greatest("carried", "pinned"))
        .withColumns(
            {"spans": expr(spans_sql), "system": expr("slice(turns, 1, pinned)")}
        )
        .selectExpr(
            "conv_id",
            "section",
            "sections",
            "system",
            f"inline(transform(spans, (span, n) -> {window_sql}))",
        )
    )
