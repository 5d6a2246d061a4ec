"""Detection of benchmark questions and answers in documents, using one Aho-Corasick automaton and no shuffle."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickertone.llm.rows import with_struct_fields

OVERLAP_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: int, end: int>>"

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class BenchmarkMatcher:
    """Finds every occurrence of a benchmark item's ``window``-word n-grams, or of the whole item if it is shorter.

    The automaton stores each item as non-overlapping chunks of half a window, since storing all overlapping n-grams
    would take ``window`` times the memory. Every n-gram contains a complete chunk, so only the few n-grams around a
    chunk match are looked up. The cost is independent of how many items share the chunk.
    """

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        self.automaton = ahocorasick.Automaton()
        self.items_with = {}
        for item_id, text in items:
            if words := text.translate(NORMALISATION_TABLE).split():
                ngram_size = min(window, len(words))
                chunk_size = ngram_size if ngram_size < window else (window + 1) // 2
                for start in range(len(words) - ngram_size + 1):
                    self.items_with.setdefault(
                        b" ".join(words[start : start + ngram_size]), []
                    ).append(item_id)
                for start in range(0, len(words) - chunk_size + 1, chunk_size):
                    chunk = _join_padded_words(words[start : start + chunk_size])
                    self.automaton.add_word(
                        chunk,
                        tuple(
                            {*self.automaton.get(chunk, ()), (chunk_size, ngram_size)}
                        ),
                    )
        self.automaton.make_automaton()

    def overlap(self, text: bytes) -> dict:
        """Compute the ``OVERLAP_SCHEMA`` fields for one UTF-8 text."""
        words = text.translate(NORMALISATION_TABLE).split()
        hit_mask = np.zeros(len(words), bool)
        matched_ngrams = set()
        for start, end in self._around_pieces(words):
            if (ngram := b" ".join(words[start:end])) in self.items_with:
                hit_mask[start:end] = True
                matched_ngrams.add(ngram)
        item_ids = sorted(
            {item_id for ngram in matched_ngrams for item_id in self.items_with[ngram]}
        )
        spans = _map_to_original_spans(text, hit_mask) if matched_ngrams else []
        return {
            "n_words": len(words),
            "n_hit": np.count_nonzero(hit_mask),
            "item_ids": item_ids,
            "spans": spans,
        }

    def _around_pieces(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` word offsets of each candidate n-gram containing a matched chunk, once each."""
        normalised_text = _join_padded_words(words)
        next_start_by_size = defaultdict(int)
        prev_match_end = chunk_end = 0
        for match_end, sizes in (
            self.automaton.iter(normalised_text) if len(self.automaton) else ()
        ):
            chunk_end += normalised_text.count(" ", prev_match_end, match_end)
            prev_match_end = match_end
            for chunk_size, ngram_size in sizes:
                starts = range(
                    max(chunk_end - ngram_size, next_start_by_size[ngram_size]),
                    min(chunk_end - chunk_size, len(words) - ngram_size) + 1,
                )
                yield from ((start, start + ngram_size) for start in starts)
                next_start_by_size[ngram_size] = max(
                    next_start_by_size[ngram_size], starts.stop
                )


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    percent: float = 5,
    item_texts: Sequence[str] = ("text",),
    item_id_col: str = "item_id",
    text_col: str = "text",
    most_benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every document.

    Each column in ``item_texts``, such as a question and its answer, is matched separately, ignoring ASCII case and
    punctuation. A word is a hit if it is part of a matching n-gram. A document is contaminated if it has any hits and
    they make up at least ``percent`` percent of its words. ``spans`` are their character ranges in the original text.

    Null and empty texts have no words in either table, and long texts are not truncated. Item ids are returned as
    sorted, distinct strings, with a null id as the empty string. Duplicate documents get identical results, existing
    columns with the output names are overwritten, and either table may be empty. Each task holds the automaton and the
    n-gram index, about 100 bytes per benchmark byte, so a benchmark larger than ``most_benchmark_bytes`` is rejected.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = _collect_benchmark_items(
        benchmark_df, item_id_col, item_texts, most_benchmark_bytes
    )
    schema = StructType.fromDDL(OVERLAP_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_overlaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(items, window)
        for texts in batches:
            yield pa.array(
                [matcher.overlap(text.as_py() or b"") for text in texts], arrow_type
            )

    # Marked nondeterministic only to stop Spark from duplicating the UDF call in a downstream filter.
    overlap_df = with_struct_fields(
        docs_df,
        compute_overlaps.asNondeterministic()(col(text_col).cast("binary")),
        schema.names,
    )
    hit_count = col("n_hit")
    return overlap_df.withColumn(
        "contaminated", (hit_count > 0) & (hit_count * 100 >= col("n_words") * percent)
    )


def _collect_benchmark_items(
    benchmark_df: DataFrame, id_col: str, text_cols: Sequence[str], max_bytes: int
) -> list[tuple[str, bytes]]:
    items_df = benchmark_df.select(
        coalesce(col(id_col).cast("string"), lit("")).alias("id"),
        explode(array(*(col(name).cast("binary") for name in text_cols))).alias("text"),
    ).where("length(text) > 0")
    if (
        items_df.agg(F.sum(octet_length("id") + length("text"))).first()[0] or 0
    ) > max_bytes:
        raise ValueError(
            f"The benchmark exceeds {max_bytes} bytes; raise most_benchmark_bytes if memory allows."
        )
    return [(item_id, bytes(text)) for item_id, text in items_df.collect()]


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that matches align to word boundaries. Decodes one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _map_to_original_spans(text: bytes, hit_mask: np.ndarray) -> list[dict]:
    word_spans = [
        word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    hit_ranges = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [
        {"start": word_spans[start][0], "end": word_spans[end - 1][1]}
        for start, end in hit_ranges
    ]
