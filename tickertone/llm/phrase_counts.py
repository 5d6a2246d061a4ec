"""Exact counts of words and selected phrases, each computed in a single scan that shuffles only the counts.

Texts are tokenised once and stored in dictionary-encoded chunks, each with its own vocabulary.
Tasks select the phrases to count using Bloom filters of bounded size. A false positive only adds an extra exact
count, since the shuffle and aggregation are keyed on the phrases themselves.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from tickertone.operators.rows import union_all
from tickertone.schemas import to_ddl
from tickertone.session import configured
from tickertone.workspace import materialize

MAX_BUFFER_BYTES = 8 << 20
# Keep Arrow batches small, because several copies of each are held off-heap.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
# Sentinel token that separates two segments of text.
BOUNDARY_TOKEN = "."

_NORMALISATION_TABLE = bytes.maketrans(b",;:!?\n\v\f\r", b".........").lower()
_CHUNK_SCHEMA = {
    "lang": "string",
    "vocabulary": "binary",
    "hashes": "binary",
    "ids": "binary",
}
_CHUNKS_PER_FILE = 4
_COUNT_SCHEMA = "lang string, phrase string, neighbours string, count bigint"
_SPARK_HASH_SEED = 42
# Bit offsets into a phrase's hash: three select the bits within a Bloom filter cell, and one selects the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18
_ROTATION_BITS = 7
_HASH_BATCH_SIZE = 1 << 13


def broadcast_bloom_filters(tables: list[DataFrame], n_cells: int) -> Broadcast:
    """Broadcast one Bloom filter per ``(lang, phrase)`` table, each with ``n_cells`` 64-bit cells (a power of two)."""
    hash_step = f"(shiftleft(h, {_ROTATION_BITS}) | shiftrightunsigned(h, {64 - _ROTATION_BITS})) ^ xxhash64(lang, word)"
    hashed = union_all(
        [
            table.selectExpr(f"{n} AS filter", "lang", "phrase")
            for n, table in enumerate(tables)
        ]
    )
    hashed = hashed.selectExpr(
        "filter", f"aggregate(split(phrase, ' '), 0L, (h, word) -> {hash_step}) AS h"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(h, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell = expr(f"shiftright(h, {_CELL_SHIFT}) & {n_cells - 1}")
    filter_idx, cell_idx, cell_values = map(
        np.asarray,
        hashed.groupBy("filter", cell).agg(bit_or(expr(bitmask))).toArrow().columns,
    )
    filters = np.zeros((len(tables), n_cells), np.int64)
    filters[filter_idx, cell_idx] = cell_values
    return hashed.sparkSession.sparkContext.broadcast(filters.view(np.uint64))


def materialize_token_chunks(texts: DataFrame) -> DataFrame:
    """Tokenise ``(lang, text)`` rows and materialize them as chunks, each holding whole texts of one language."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text_batch in _batch_by_language(batches):
            normalised = (
                b".".join([b"", *text_batch, b""])
                .translate(_NORMALISATION_TABLE)
                .replace(b".", b" . ")[1:-1]
            )
            words = _split_tokens(pa.array([normalised])).dictionary_encode()
            vocabulary = words.dictionary.view(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            seeds = repeat(xxhash.xxh64_intdigest(lang.encode(), _SPARK_HASH_SEED))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, vocabulary, seeds), np.uint64
            )
            chunk = (
                lang,
                b" ".join(vocabulary),
                hashes.tobytes(),
                words.indices.to_numpy().tobytes(),
            )
            yield pa.record_batch(
                {name: [value] for name, value in zip(_CHUNK_SCHEMA, chunk)}
            )

    # Limit the rows per file, because the Parquet writer and reader batch many rows regardless of their size.
    with configured(
        texts.sparkSession, {"spark.sql.files.maxRecordsPerFile": str(_CHUNKS_PER_FILE)}
    ):
        return materialize(
            texts.select("lang", col("text").cast("binary")).mapInArrow(
                encode_chunks, to_ddl(_CHUNK_SCHEMA)
            ),
            "words",
        )


def count_words(chunks: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, count)`` for every word. The empty phrase holds the language's total word count."""
    return _aggregate_counts(chunks, lambda chunk: [chunk.unigrams()]).drop(
        "neighbours"
    )


def count_phrases(
    chunks: DataFrame,
    frequent_word_filter: Broadcast,
    phrase_filters: Broadcast,
    max_words: int,
) -> DataFrame:
    """Return ``(lang, phrase, neighbours, count)`` for the phrases of frequent words selected by ``phrase_filters``.

    The first filter holds the phrases to extend; their one-word extensions have null ``neighbours``. The second holds
    the phrases to count; their ``neighbours`` are the preceding and following words, with ``BOUNDARY_TOKEN`` where
    there is none or more than one. The third holds all prefixes of both sets, so that most start positions are pruned
    after a single word.
    """

    def count_chunk(chunk: _TokenChunk) -> Iterator[pa.Table]:
        (word_filter,), (extend_filter, count_filter, prefix_filter) = (
            frequent_word_filter.value,
            phrase_filters.value,
        )
        is_frequent = _might_contain(word_filter, chunk.hashes)
        is_frequent[0] = False
        starts = np.flatnonzero(
            (is_frequent & _might_contain(prefix_filter, chunk.hashes))[chunk.ids]
        )
        hashes = chunk.hashes[chunk.ids[starts]]
        for n_words in range(2, max_words + 1):
            last_ids = chunk.ids[starts + n_words - 1]
            can_extend = is_frequent[last_ids]
            starts = starts[can_extend]
            hashes = hashes[can_extend]
            last_ids = last_ids[can_extend]
            yield chunk.phrases(
                starts[_might_contain(extend_filter, hashes)],
                n_words,
                with_neighbours=False,
            )
            hashes = (
                hashes << _ROTATION_BITS | hashes >> 64 - _ROTATION_BITS
            ) ^ chunk.hashes[last_ids]
            is_prefix = _might_contain(prefix_filter, hashes)
            starts = starts[is_prefix]
            hashes = hashes[is_prefix]
            yield chunk.phrases(
                starts[_might_contain(count_filter, hashes)],
                n_words,
                with_neighbours=True,
            )

    return _aggregate_counts(chunks, count_chunk)


class _TokenChunk:
    """Texts of one language, encoded as ``ids`` into ``vocabulary``. Id 0 is ``BOUNDARY_TOKEN``, which pads both ends."""

    def __init__(self, chunk: pa.RecordBatch):
        self.lang = chunk["lang"][0]
        self.vocabulary = _split_tokens(chunk["vocabulary"])
        self.hashes = np.frombuffer(chunk["hashes"][0].as_py(), np.uint64)
        self.ids = np.frombuffer(chunk["ids"][0].as_py(), np.int32)

    def unigrams(self) -> pa.Table:
        counts = np.bincount(self.ids)
        counts[0] = len(self.ids) - counts[0]
        return self._table(
            pa.concat_arrays([pa.array([""]), self.vocabulary[1:]]), None, counts
        )

    def phrases(
        self, starts: np.ndarray, n_words: int, with_neighbours: bool
    ) -> pa.Table:
        word_cols = [str(offset) for offset in range(n_words)]
        neighbour_cols = ["-1", str(n_words)] * with_neighbours
        occurrences = pa.table(
            {
                offset: self.ids[starts + int(offset)]
                for offset in word_cols + neighbour_cols
            }
        )
        aggregations = [
            ([], "count_all"),
            *((column, func) for column in neighbour_cols for func in ("min", "max")),
        ]
        stats = occurrences.group_by(word_cols, use_threads=False).aggregate(
            aggregations
        )
        neighbour_ids = [
            pc.if_else(
                pc.equal(stats[f"{c}_min"], stats[f"{c}_max"]), stats[f"{c}_min"], 0
            )
            for c in neighbour_cols
        ]
        neighbours = self._spelled(neighbour_ids) if neighbour_ids else None
        return self._table(
            self._spelled(stats.select(word_cols).columns),
            neighbours,
            stats["count_all"],
        )

    def _spelled(self, columns: list[pa.ChunkedArray]) -> pa.Array:
        return pc.binary_join_element_wise(
            *(self.vocabulary.take(ids.combine_chunks()) for ids in columns), " "
        )

    def _table(
        self, phrases: pa.Array, neighbours: pa.Array | None, counts: Iterable[int]
    ) -> pa.Table:
        neighbours = (
            pa.nulls(len(phrases), pa.string()) if neighbours is None else neighbours
        )
        lang = pa.repeat(self.lang, len(phrases))
        return pa.table(
            {"lang": lang, "phrase": phrases, "neighbours": neighbours, "count": counts}
        )


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    matches = np.empty(len(hashes), bool)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = hashes[start : start + _HASH_BATCH_SIZE]
        cells = bloom_filter.take(
            (batch >> _CELL_SHIFT & len(bloom_filter) - 1).view(np.int64)
        )
        first, second, third = (cells >> (batch >> shift & 63) for shift in _BIT_SHIFTS)
        matches[start : start + len(batch)] = first & second & third & 1
    return matches


def _split_tokens(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(
        texts.cast(pa.binary()).view(pa.string())
    ).flatten()


def _aggregate_counts(
    chunks: DataFrame, count_chunk: Callable[[_TokenChunk], Iterable[pa.Table]]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            for table in count_chunk(_TokenChunk(chunk)):
                yield from filter(len, table.to_batches())

    return (
        chunks.mapInArrow(count_partition, _COUNT_SCHEMA)
        .groupBy("lang", "phrase", "neighbours")
        .agg(F.sum("count").alias("count"))
    )


def _batch_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[bytes]]]:
    """Batch whole texts by language, flushing the largest buffer whenever the total exceeds ``MAX_BUFFER_BYTES``."""
    buffers = defaultdict(list)
    bytes_by_lang = Counter()
    total_bytes = 0
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), (text.as_py() for text in batch["text"])
        ):
            buffers[lang].append(text)
            bytes_by_lang[lang] += len(text) + 1
            total_bytes += len(text) + 1
            while total_bytes > MAX_BUFFER_BYTES:
                largest_lang = max(bytes_by_lang, key=bytes_by_lang.get)
                total_bytes -= bytes_by_lang.pop(largest_lang)
                yield largest_lang, buffers.pop(largest_lang)
    yield from buffers.items()
