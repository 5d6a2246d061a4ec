"""Synthetic documents and single-process reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """key row salt slice before total place size draw fraction shard slot score predicted fingerprint component
    first line line_id removed n_lines n_words spans contaminated tokens parts whole epoch id vector leaf payload tie
    bigram license dice path value features probability secrets label result a.b conversation section sections position
    count task row_no seen said rows shape head window phrase prefixes""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) rows, filling omitted columns with null."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlü", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def components_from_edges(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def components_from_predicate(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    nodes = set(nodes)
    return components_from_edges(
        nodes, (pair for pair in combinations(nodes, 2) if has_edge(*pair))
    )


def reference_simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def make_reference_matcher(
    items: Iterable[tuple], window_size: int
) -> Callable[[str | None], tuple[int, int, list[str]]]:
    """Return a function that computes a text's word count, matched word count and matched benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window_size], set()).add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, ngram_index))

    def compute_overlap(text: str | None) -> tuple[int, int, list[str]]:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(ids)
        return len(words), len(matched_positions), sorted(matched_ids)

    return compute_overlap
