"""Synthetic chat turns and single-process reference implementations of chat repair and formatting."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPEAKERS = ("user", "assistant")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows):
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in turns_by_conv.items()
    }


def generate_random_chats(seed, num_chats, max_turns, texts):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    return [
        (
            conv_id or None,
            rng.choice([None, *range(3 * max_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(num_chats)
        for _ in range(rng.randint(1, max_turns))
    ]


def reference_repair(turns, insert_cost):
    """Return the defect counts and the cost, audit trail and (role, text) turns of the minimum-cost repair.

    Uses dynamic programming, extending only the best candidate for each output length.
    """
    defects = []
    for index, (_, role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in [row[1:] for row in turns[:index]]
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else "truncated" if last_char not in ".!?" else None
            )
        )

    def encode_roles(path):
        return "".join(role[:1] or "?" for role, _ in path[2])

    def prune(paths):
        valid_paths = [
            path for path in paths if re.fullmatch("s?(ua)*u?", encode_roles(path))
        ]
        return list(
            {
                encode_roles(path): path for path in sorted(valid_paths, reverse=True)
            }.values()
        )

    def with_inserts(paths):
        for _ in range(2):
            paths = prune(
                paths
                + [
                    (c + insert_cost, a + "I", [*out, (r, "")])
                    for c, a, out in paths
                    for r in SPEAKERS
                ]
            )
        return paths

    paths = with_inserts([(0, "", [])])
    for (_, role, text), defect in zip(turns, defects):
        edits, penalty = [(2, "D", [])], 5 * (defect == "truncated")
        if defect not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text)]),
                *((1 + penalty, "R", [(r, text)]) for r in SPEAKERS),
            ]
        paths = with_inserts(
            [
                (c + edit_cost, a + op, out + new)
                for c, a, out in paths
                for edit_cost, op, new in edits
            ]
        )
    cost, audit, repaired = min(
        path for path in paths if re.fullmatch("(s?(ua)+)?", encode_roles(path))
    )
    turn_numbers = {turn for turn, *_ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
        repaired,
    )


def reference_repair_digest(turns, insert_cost=5):
    *stats, repaired = reference_repair(turns, insert_cost)
    return *stats, sha256("\n".join(map(":".join, repaired)))


def reference_format_digest(turns):
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for _, role, text in turns)),
        len(loss_text),
        sha256(loss_text),
    )
