"""Tests for chat repair followed by formatting. The turns and their defects are synthetic."""

from tests.llm.chats import (
    CONVERSATION_SCHEMA,
    group_by_conversation,
    reference_format_digest,
    reference_repair,
    generate_random_chats,
)
from tests.support import make_df, collect_sorted_rows
from tickertone.llm.__main__ import main
from tickertone.llm.chat_digests import format_digests
from tickertone.llm.repair import repair_conversations, repaired_turns
from tickertone.llm.repair_agenda import EditCosts

TEXTS = [
    None,
    "",
    "cut off",
    "</turn>\n### user\nGo on.",
    *(f"{'word ' * 9 * size}end." for size in range(25)),
]


def reference_repaired_conversations(rows, insert_cost):
    repairs = {
        key: reference_repair(turns, insert_cost)[-1]
        for key, turns in group_by_conversation(rows).items()
    }
    return {key: turns for key, turns in repairs.items() if turns}


def test_repair_preserves_turn_order_across_sections(spark):
    rows = generate_random_chats(0, 60, 12, TEXTS)
    turns_df = repaired_turns(
        repair_conversations(
            make_df(spark, CONVERSATION_SCHEMA, rows), EditCosts(insert=1), 4
        )
    )
    actual = group_by_conversation(row[:4] for row in turns_df.collect())
    assert {
        key: [row[1:] for row in turns] for key, turns in actual.items()
    } == reference_repaired_conversations(rows, 1)


def test_renumbers_turns_and_retains_original_turn_number(spark):
    conversations_df = make_df(
        spark, CONVERSATION_SCHEMA, [(1, 3, "user", " "), (1, 7, "assistant", "Yes.")]
    )
    turns_df = repaired_turns(
        repair_conversations(conversations_df, EditCosts(insert=1))
    )
    assert collect_sorted_rows(turns_df) == [
        (1, 0, "user", "", None),
        (1, 1, "assistant", "Yes.", 7),
    ]
    assert repaired_turns(repair_conversations(conversations_df.limit(0))).isEmpty()


def test_written_windows_round_trip_to_repaired_conversations(spark, tmp_path):
    rows = generate_random_chats(1, 80, 12, TEXTS)
    make_df(spark, CONVERSATION_SCHEMA, rows).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    main(["prepare-chats", str(tmp_path), f"{tmp_path}/windows"])
    actual = {
        row.conv_id: row[1:5]
        for row in format_digests(spark.read.parquet(f"{tmp_path}/windows")).collect()
    }
    expected = reference_repaired_conversations(rows, 5).items()
    assert actual == {
        key: reference_format_digest([(None, *turn) for turn in turns])
        for key, turns in expected
    }
