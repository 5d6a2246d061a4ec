"""Find the minimum-cost edits for a section using Knuth's generalisation of Dijkstra's algorithm (1977).

An item ``(n, state)`` means that the first n rows can be repaired into a role sequence that leaves the grammar in that
state. It is derived from two antecedents: a shorter item, and a step that is either a single edit or the complete
repair of a section. Its weight is the sum of their costs and the concatenation of their audits (edit sequences). This
is never less than the weight of the item it extends, and it is monotone: given two equal-cost audits of the same rows,
neither is a prefix of the other, since the remainder could only be insertions. The first derivation of an item popped
from the agenda (a priority queue) therefore has the minimum weight.
"""

import heapq
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

# State machine for the grammar (s? (u a)+)? over role initials. DONE follows a complete conversation's last row.
START, PROMPTED, ASKED, ANSWERED, DONE = STATES = range(5)
STATE_TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
ACCEPTING_STATES = (START, ANSWERED)
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# An Item is (number of rows or sections consumed, resulting state). A Weight is (cost, audit).
Item = tuple[int, int]
Weight = tuple[int, Sequence]
StepFunction = Callable[[int, int], Iterator[tuple[Item, Weight]]]


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row is free; ``truncated`` is an extra penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def find_min_cost_derivations(
    axiom: Item, empty_audit: Sequence, step_fn: StepFunction, goals: Collection[Item]
) -> dict[Item, Weight]:
    """Return the minimum weight of each goal derivable from ``axiom``, starting at zero cost with ``empty_audit``."""
    heap = [((0, empty_audit), axiom)]
    settled = {}
    remaining_goals = set(goals)
    while heap and remaining_goals:
        (cost, audit), item = heapq.heappop(heap)
        if item not in settled:
            settled[item] = cost, audit
            remaining_goals.discard(item)
            for next_item, (step_cost, step_audit) in step_fn(*item):
                if next_item not in settled:
                    heapq.heappush(
                        heap, ((cost + step_cost, audit + step_audit), next_item)
                    )
    return {goal: settled[goal] for goal in goals if goal in settled}


def repair_section(
    shape: Sequence[str], entry: int, goal: int, costs: EditCosts
) -> dict:
    """Return the minimum-cost repair between two states. ``shape`` holds each row's role initial and fault code.

    For each output turn, ``picks`` holds the source row index (None if inserted) and ``roles`` the new role (None if
    the row is kept unchanged).
    """
    goal_item = len(shape), goal
    cost, audit = find_min_cost_derivations(
        (0, entry), "", _make_edit_steps(shape, goal == DONE, costs), [goal_item]
    )[goal_item]
    source_indices = []
    roles = []
    row_index = 0
    state = entry
    for edit in audit:
        if edit != "D":
            source_indices.append(None if edit == "I" else row_index)
            roles.append(None if edit == "K" else _expected_role(state))
            state = STATE_TRANSITIONS[state, (roles[-1] or shape[row_index])[0]]
        row_index += edit != "I"
    return {"cost": cost, "audit": audit, "picks": source_indices, "roles": roles}


def compute_section_transitions(
    shape: Sequence[str], is_last: bool, costs: EditCosts
) -> list[dict]:
    """Return a section's minimum repair ``cost`` for each reachable pair of entry and goal ``states``.

    Results are sorted by audit, so higher tree levels can break ties by list index instead of by the audit itself.
    """
    goals = [(len(shape), state) for state in STATES if is_last == (state == DONE)]
    derivations = _search_from_all_states(
        "", _make_edit_steps(shape, is_last, costs), goals
    )
    return [
        {"cost": cost, "states": [entry, goal]} for _, cost, entry, goal in derivations
    ]


def merge_section_transitions(sections: Sequence[Sequence[dict]]) -> list[dict]:
    """Merge :func:`compute_section_transitions` results of consecutive sections, with ``states`` at every boundary."""

    def step_fn(section_index: int, state: int) -> Iterator[tuple[Item, Weight]]:
        for rank, transition in enumerate(
            sections[section_index] if section_index < len(sections) else ()
        ):
            if transition["states"][0] == state:
                yield (section_index + 1, transition["states"][-1]), (
                    transition["cost"],
                    (rank,),
                )

    return [
        {
            "cost": cost,
            "states": [
                entry,
                *(
                    section[rank]["states"][-1]
                    for section, rank in zip(sections, ranks)
                ),
            ],
        }
        for ranks, cost, entry, _ in _search_from_all_states(
            (), step_fn, [(len(sections), state) for state in STATES]
        )
    ]


def _search_from_all_states(
    empty_audit: Sequence, step_fn: StepFunction, goals: Collection[Item]
) -> list[tuple[Sequence, int, int, int]]:
    return sorted(
        (audit, cost, entry, goal)
        for entry in STATES[:DONE]
        for (_, goal), (cost, audit) in find_min_cost_derivations(
            (0, entry), empty_audit, step_fn, goals
        ).items()
    )


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _make_edit_steps(
    shape: Sequence[str], is_last: bool, costs: EditCosts
) -> StepFunction:
    """Build the step function for single edits. A turn inserted between two sections belongs to the later one."""

    def step_fn(row_index: int, state: int) -> Iterator[tuple[Item, Weight]]:
        if state == DONE or (row_index == len(shape) and not is_last):
            return
        next_state = STATE_TRANSITIONS[state, _expected_role(state)[0]]
        yield (row_index, next_state), (costs.insert, "I")
        if row_index == len(shape):
            if state in ACCEPTING_STATES:
                yield (row_index, DONE), (0, "")
            return
        role_initial, fault = shape[row_index]
        yield (row_index + 1, state), (costs.delete, "D")
        if fault not in (BLANK, DUPLICATE):
            penalty = costs.truncated if fault == TRUNCATED else 0
            yield (row_index + 1, next_state), (costs.rerole + penalty, "R")
            if (state, role_initial) in STATE_TRANSITIONS:
                yield (row_index + 1, STATE_TRANSITIONS[state, role_initial]), (
                    penalty,
                    "K",
                )

    return step_fn
