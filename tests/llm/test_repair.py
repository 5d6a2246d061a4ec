"""The test chat turns and their defects are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.llm.chats import (
    CONVERSATION_SCHEMA,
    group_by_conversation,
    reference_repair_digest,
    generate_random_chats,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tickertone.llm import repair
from tickertone.llm.chat_digests import repair_digests
from tickertone.llm.repair import repair_conversations
from tickertone.llm.repair_agenda import EditCosts
from tickertone.workspace import materialize

TEXTS = [
    None,
    "",
    " \v",
    "cut off",
    "é",
    *(f"Line {number}{'.!?'[number % 3]}\n" for number in range(25)),
]


@pytest.mark.parametrize(
    ("most_turns", "section_turns", "insert"), [(8, 1024, 5), (27, 3, 1)]
)
def test_repairs_match_exhaustive_search_regardless_of_section_size(
    spark, monkeypatch, most_turns, section_turns, insert
):
    monkeypatch.setattr(repair, "SECTIONS_JOINED", 3)
    rows = generate_random_chats(most_turns, 400, most_turns, TEXTS)
    conversations = with_conflicting_columns(make_df(spark, CONVERSATION_SCHEMA, rows))
    actual = repair_digests(
        repair_conversations(conversations, EditCosts(insert=insert), section_turns)
    ).collect()
    expected = {
        conv_id: reference_repair_digest(turns, insert)
        for conv_id, turns in group_by_conversation(rows).items()
    }
    assert {row.conv_id: row[1:] for row in actual} == expected
    # With the default costs, deleting a row is always cheaper than inserting one.
    assert set("".join(row.audit for row in actual)) == set(
        "DIKR" if insert == 1 else "DKR"
    )


def test_repaired_turns_reflect_each_edit_type(spark):
    long_text = "Long. " * 200_000
    rows = [
        (0, "system", "Be brief."),
        (1, "user", long_text),
        (1, "user", long_text),
        (4, "user", "Yes."),
        (5, "user", "Why?"),
    ]
    conversations = make_df(spark, CONVERSATION_SCHEMA, [(1, *row) for row in rows])
    (result,) = repair_conversations(conversations, EditCosts(insert=1)).collect()
    assert (
        result.gaps,
        result.duplicate,
        result.illegal,
        result.cost,
        result.audit,
    ) == (2, 1, 3, 4, "KKDIKR")
    assert result.turns == [
        *rows[:2],
        (None, "assistant", ""),
        rows[3],
        (5, "assistant", "Why?"),
    ]


def test_heavily_duplicated_row_is_split_across_sections(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "1L AS conv_id", "bigint(NULL) AS turn", "'user' AS role", "'Hi.' AS text"
    )
    sections = repair_conversations(duplicates_df, section_turns=100)
    assert collect_sorted_rows(
        sections.groupBy("audit").agg(count("*"), F.sum("duplicate"))
    ) == [("D" * 100, 50, 4999)]


def test_shuffles_texts_once_and_handles_empty_input(spark):
    conversations = materialize(
        make_df(spark, CONVERSATION_SCHEMA, [(1, 0, "user", "Hi.")]), "chats"
    )
    repaired = repair_conversations(conversations)
    assert get_physical_plan(repaired).count("Exchange") == 1
    assert repair_digests(repair_conversations(conversations.limit(0))).isEmpty()
