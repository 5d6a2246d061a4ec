"""Repairing the structure of conversations: an optional system turn, and then user and assistant in turn.

Faults are found, and edits applied, by built-in functions. Only a section's shape, two letters a row, goes to the
agenda that chooses the edits. Where a conversation has several sections, each is first solved between all states of
the grammar, and a tree of such results decides in which state each section starts and ends. The outcome is exactly
that of solving the conversation whole.
"""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickertone.llm import repair_agenda as agenda
from tickertone.llm.conversations import (
    SECTION_KEYS,
    SECTION_TURNS,
    TURN_ORDER_COLUMNS,
    split_into_sections,
)
from tickertone.llm.repair_agenda import (
    BLANK,
    DONE,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
)
from tickertone.llm.rows import with_group_aggregate
from tickertone.workspace import materialize

FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULT_CODES, "illegal", "cost")
SECTIONS_JOINED = 256
# More turns than the array of one section can hold.
SECTION_STRIDE = 1 << 31

_TRANSITIONS_SCHEMA = "array<struct<cost: bigint, states: array<int>>>"
_REPAIR_SCHEMA = (
    "struct<cost: bigint, audit: string, picks: array<int>, roles: array<string>>"
)
_WHITE_SPACE = r"\x20\x09-\x0D"
_COMPLETE_TEXT_PATTERN = rf"(?s)\A(?>.*[^{_WHITE_SPACE}])(?<=[.!?])"


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """The cheapest repair of each conversation in ``(conv_id, turn, role, text)``, as one row per ``section``.

    A row counts as ``blank``, else as a ``duplicate`` of an earlier role and text, else as ``truncated`` if it doesn't
    end in one of ``.!?``. ``gaps`` counts skipped turn numbers, and ``illegal`` neighbours whose roles can't follow one
    another; a role is known by its initial. The edits Keep, Rerole, Delete and Insert then give the ``turns``. Blank
    and duplicate rows must go, and inserted turns have no number and no text. ``audit`` has the edits' initials; of
    equally cheap repairs, the one whose audit sorts first is taken. A conversation's sections add up and join in order.

    Null turns come first, and equal turns go by role and text. A null role or text is empty, and null ids are one
    conversation. Repeated rows are duplicates. Texts of any length are compared whole, other columns are ignored, and
    an empty table gives no rows. The texts of conversations that fit one section are shuffled once.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "No edit can have a negative cost, and inserting can't be free."
        )
    short, long = split_into_sections(conversations, section_turns)
    sections = _summarise_sections(short.withColumn("seen", lit(False))).selectExpr(
        "*",
        "IF(false, final_row, NULL) AS previous",
        f"{START} AS entry",
        f"{DONE} AS goal",
    )
    if long is not None:
        sections = sections.unionByName(_link_sections(long, costs))
    solve = _make_memoized_udf(
        lambda *question: agenda.repair_section(*question, costs), _REPAIR_SCHEMA
    )
    neighbours = "zip_with(array_prepend(speakers, previous), speakers, (a, b) -> {})"
    skipped = neighbours.format(
        "IF(b.turn > a.turn, try_subtract(b.turn - 1, a.turn), 0)"
    )
    clashing = neighbours.format(
        "concat(a.initial, b.initial) NOT IN ('su', 'ua', 'au')"
    )
    picked = "get(rows, pick)"
    turn = f"struct({picked}.turn AS turn, nvl(new_role, {picked}.role) AS role, nvl({picked}.text, '') AS text)"
    return sections.withColumn("repair", solve("shape", "entry", "goal")).selectExpr(
        "conversation.conv_id",
        "section",
        "sections",
        f"aggregate({skipped}, 0L, (total, gap) -> try_add(total, gap)) AS gaps",
        *(
            f"bigint(size(filter(shape, row -> endswith(row, '{code}')))) AS {name}"
            for name, code in FAULT_CODES.items()
        ),
        f"bigint(size(filter({clashing}, clash -> clash))) AS illegal",
        "repair.cost",
        "repair.audit",
        f"zip_with(repair.picks, repair.roles, (pick, new_role) -> {turn}) AS turns",
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The result of :func:`repair_conversations` as ``(conv_id, turn, role, text, given_turn)``, without a shuffle.

    ``turn`` counts from 0 in the repaired order, and skips ahead where a long conversation's next section starts.
    ``given_turn`` is the row's number before the repair, and null if it was inserted. A conversation of which nothing
    stays has no rows.
    """
    turns = repaired.selectExpr(
        "conv_id", "section", "posexplode(turns) AS (place, row)"
    )
    number = f"section * {SECTION_STRIDE} + place AS turn"
    return turns.selectExpr(
        "conv_id", number, "row.role", "row.text", "row.turn AS given_turn"
    )


def _summarise_sections(turns: DataFrame) -> DataFrame:
    """One row per section, with its ``rows`` in order, their turns and initials as ``speakers``, and its ``shape``."""
    rows = sort_array(collect_list(struct(*TURN_ORDER_COLUMNS, "seen"))).alias("rows")
    initial = "IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), '?')"
    fault = f"""CASE WHEN NOT row.text RLIKE r'[^{_WHITE_SPACE}]' THEN '{BLANK}'
                     WHEN row.seen OR array_position(said, said[n]) <= n THEN '{DUPLICATE}'
                     WHEN row.text RLIKE r'{_COMPLETE_TEXT_PATTERN}' THEN '{SOUND}' ELSE '{TRUNCATED}' END"""
    return (
        turns.groupBy(*SECTION_KEYS, "sections")
        .agg(rows)
        .withColumn("said", expr("arrays_zip(rows.text, rows.role)"))
        .withColumn(
            "speakers",
            expr(
                f"transform(rows, row -> struct(row.turn AS turn, {initial} AS initial))"
            ),
        )
        .withColumn(
            "shape",
            expr(f"transform(rows, (row, n) -> concat(speakers[n].initial, {fault}))"),
        )
        .withColumn("final_row", element_at("speakers", -1))
        .drop("said")
    )


def _link_sections(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """The sections of long conversations, with the ``previous`` row and the states ``entry`` and ``goal`` of each."""
    said = turns.withColumn("said", struct("conversation", "role", sha2("text", 256)))
    firsts = with_group_aggregate(
        said, "said", ["position"], "first", F.min, col("position")
    )
    sections = materialize(
        _summarise_sections(firsts.withColumn("seen", expr("first < position"))),
        "talk-sections",
    )
    cross = _make_memoized_udf(
        lambda *question: agenda.compute_section_transitions(*question, costs),
        _TRANSITIONS_SCHEMA,
    )
    leaves = sections.select(
        *SECTION_KEYS,
        "sections",
        cross("shape", expr("section + 1 = sections")).alias("crossings"),
    )
    previous = sections.selectExpr(
        "conversation", "section + 1 AS section", "final_row AS previous"
    )
    return sections.join(previous, SECTION_KEYS, "left").join(
        _resolve_boundary_states(leaves), SECTION_KEYS
    )


def _resolve_boundary_states(nodes: DataFrame) -> DataFrame:
    """The ``entry`` and ``goal`` of each node of a level: its parents join their children, choose, and hand down."""
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_SCHEMA))

    @arrow_udf(_TRANSITIONS_SCHEMA)
    def joined(runs: pa.Array) -> pa.Array:
        return pa.array(
            [agenda.merge_section_transitions(run.as_py()) for run in runs], arrow_type
        )

    children = nodes.selectExpr(
        "conversation",
        f"section div {SECTIONS_JOINED} AS section",
        f"(sections - 1) div {SECTIONS_JOINED} + 1 AS sections",
        "struct(section, crossings) AS child",
    )
    runs = children.groupBy(*SECTION_KEYS, "sections").agg(
        expr("sort_array(collect_list(child)).crossings AS crossings")
    )
    parents = materialize(
        runs.withColumn("crossings", joined("crossings")), "talk-crossings"
    )
    chosen = parents.where("sections = 1").selectExpr(
        *SECTION_KEYS, f"{START} AS entry", f"{DONE} AS goal"
    )
    if not (inner := parents.where("sections > 1")).isEmpty():
        chosen = chosen.union(_resolve_boundary_states(inner))
    states = "filter(crossings, way -> way.states[0] = entry AND element_at(way.states, -1) = goal)[0].states AS states"
    child = f"struct(section * {SECTIONS_JOINED} + n AS section, states[n] AS entry, state AS goal)"
    handed_down = (
        f"inline(transform(slice(states, 2, {SECTIONS_JOINED}), (state, n) -> {child}))"
    )
    return (
        parents.join(chosen, SECTION_KEYS)
        .selectExpr(*SECTION_KEYS, states)
        .selectExpr("conversation", handed_down)
    )


def _make_memoized_udf(
    answer: Callable[..., object], result: str
) -> Callable[..., Column]:
    """A function of a shape and further values. Most conversations share a few shapes, which a batch solves once."""
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    @arrow_udf(result)
    def answers(shapes: pa.Array, *others: pa.Array) -> pa.Array:
        questions = (
            map(tuple, shapes.to_pylist()),
            *(values.to_pylist() for values in others),
        )
        return pa.array(list(map(cache(answer), *questions)), arrow_type)

    return answers
