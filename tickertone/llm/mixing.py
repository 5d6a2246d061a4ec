"""Mix sources to target weights, as shards of fixed-length token blocks. Only built-in Spark functions are used.

1. Each source's documents are concatenated in a seeded order, and the token stream is split into blocks.
2. Each output shard samples the number of slots it allocates to each source.
3. A source's n-th slot gets the block at position n of a pseudorandom permutation. Every epoch has its own
   permutation, so no block repeats until all have been used. A final, partial epoch permutes only a
   prefix of the stream, which is a random sample of whole documents.
4. Slots and blocks are joined on source and block index. This join key has no skew, however large one source is.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tickertone.llm.rows import RowKeys, uniform, with_running_total
from tickertone.operators.lookup import broadcast_if_small
from tickertone.operators.ranking import with_global_row_number
from tickertone.workspace import materialize

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
SHUFFLE_ROUNDS = 32
LOOKUP_RANGES = 1024


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, which can be read as token blocks, documents or usage counts.

    ``sources`` has one row per source, ``layout`` one per document, and ``slots`` one per output block.
    """

    keys: RowKeys
    text_col: str
    block_length: int
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, source ``target``, ``taken`` and ``source``."""
        tokens_taken = (
            self._pieces().groupBy("key", "copy").agg(F.sum("tokens").alias("taken"))
        )
        doc_usage = self.layout.join(tokens_taken, ["key", "copy"], "left").join(
            broadcast_if_small(self.sources), "source"
        )
        return doc_usage.select(
            col("key.id").alias(self.keys.id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows, once per epoch that uses them. Only each source's last text is truncated."""
        epoch_usage = (
            self._pieces()
            .groupBy("key", "copy", "size", "epoch")
            .agg(F.sum("tokens").cast("int").alias("taken"))
        )
        text = col("row")[self.text_col]
        truncated = array_join(
            F.slice(
                regexp_extract_all(text, lit(TOKEN_PATTERN + WHITESPACE_PATTERN), 0),
                1,
                col("taken"),
            ),
            "",
        )
        row = col("row").withField(
            self.text_col, when(expr("taken = size"), text).otherwise(truncated)
        )
        return self.keys.with_rows(epoch_usage).select(row.alias("row")).select("row.*")

    def blocks(self) -> DataFrame:
        """Return ``(shard, slot, source, tokens)``. Only a source's last block of an epoch can be partial."""
        part = struct("start", "tokens", "shard", "slot", "first_token")
        doc_parts = (
            self._pieces()
            .groupBy("key", "copy", "source")
            .agg(collect_list(part).alias("parts"))
        )
        slices = _slice_tokens(col("row")[self.text_col], TOKEN_PATTERN)
        parts_with_words = zip_with(
            "parts", slices, lambda part, words: part.withField("words", words)
        )
        spans = self.keys.with_rows(doc_parts).select(
            "source", inline(parts_with_words)
        )
        tokens = flatten(
            sort_array(collect_list(struct("first_token", "words")))["words"]
        )
        return spans.groupBy("shard", "slot", col("source.name").alias("source")).agg(
            tokens.alias("tokens")
        )

    def _pieces(self) -> DataFrame:
        """Return the span of each document in each slot, as a token offset ``start`` and a length ``tokens``."""
        block_length = self.block_length
        block_range = expr(
            f"sequence(first_token div {block_length}, (first_token + size - 1) div {block_length})"
        )
        doc_blocks = self.layout.filter("size > 0").withColumn(
            "block", explode(block_range)
        )
        offset = col("block") * block_length - col("first_token")
        return (
            doc_blocks.join(self.slots, ["source", "block"])
            .withColumn("start", greatest(offset, lit(0)).cast("int"))
            .withColumn(
                "tokens",
                (least("size", offset + col("filled")) - col("start")).cast("int"),
            )
            .filter("tokens > 0")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    block_length: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus's tokens, allocated by the ``weights`` table of (source, weight).

    Tokens are delimited by ASCII whitespace. No source is read more than ``max_epochs`` times; any shortfall is
    redistributed among the other sources by weight. Each source then meets its target to the nearest token.

    Null and blank texts have size 0 and are never selected. Null is a valid source, and a source without a positive
    weight gets no tokens. Ids may be null or duplicated: every row is a document. Other columns are passed through,
    whatever their names, and an empty table yields an empty mix. Long texts span multiple blocks, and there is no
    limit on the number of sources.
    """
    if min(block_length, shard_blocks) < 1 or min(budget, max_epochs) < 0:
        raise ValueError(
            "Blocks and shards need a positive size; the budget and the epochs can't be negative."
        )
    token_count = coalesce(regexp_count(text_col, lit(TOKEN_PATTERN)), lit(0)).cast(
        "long"
    )
    keys = RowKeys(
        docs,
        id_col,
        source=struct(col(source_col).cast("string").alias("name")),
        size=token_count,
    )

    sources = materialize(
        _with_quotas(
            _compute_token_targets(keys.table, weights, budget, max_epochs),
            block_length,
        ),
        "sources",
    )
    n_sources, n_slots = sources.agg(
        count("*"), coalesce(F.sum("quota"), lit(0))
    ).first()

    shuffled = keys.unfolded(keys.table).withColumn(
        "place", uniform(lit(seed), "key", "copy")
    )
    doc_offsets = with_running_total(
        shuffled, ["source"], "place", ["key", "copy"], col("size")
    )
    layout = materialize(
        doc_offsets.selectExpr(
            "key", "copy", "source", "size", "before AS first_token"
        ),
        "layout",
    )
    slots = _assign_slots(
        _draw_counts(sources, n_sources, n_slots, shard_blocks, seed),
        sources,
        block_length,
        seed,
    )
    return MixPlan(keys, text_col, block_length, sources, layout, slots)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with the sources sorted in code point order, nulls last."""
    sources = docs.select(
        col(source_col).isNull().alias("unnamed"), col(source_col).alias("source")
    ).distinct()
    numbered, _ = with_global_row_number(sources, sources.columns)
    weight = lit([float(value) for value in pattern])[
        ((col("row_no") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of [0, size): the swap-or-not shuffle of Hoang, Morris and Rogaway."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(shiftrightunsigned(xxhash64(key, round_no), 1) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_token_targets(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token target, capping at ``max_epochs`` and redistributing until none exceeds its cap.

    Weights are summed as decimals, so that summation order can't change a target.
    """
    source_weights = weights.groupBy(
        expr("struct(string(source) AS name) AS source")
    ).agg(F.max("weight").alias("given"))
    source_sizes = (
        docs.groupBy("source")
        .agg(expr("sum(size * copies) AS source_size"))
        .join(source_weights, "source", "left")
    )
    weight_expr = "greatest(try_cast(given AS decimal(38, 18)), 0) AS weight"
    sources = materialize(
        source_sizes.selectExpr("source", "source_size", weight_expr), "source-sizes"
    )
    size = col("source_size")
    max_tokens = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > max_tokens
        sum_cols = (size, when(is_capped, size), when(~is_capped, col("weight")))
        total_size, capped_size, uncapped_weight = sources.agg(
            *(zeroifnull(F.sum(column)) for column in sum_cols)
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (budget * total_size - max_epochs * capped_size)
                / float(uncapped_weight)
            )
            <= scale
        ):
            return sources.withColumn(
                "target", least(max_tokens, col("weight") * scale)
            )
        scale = next_scale


def _with_quotas(targets: DataFrame, block_length: int) -> DataFrame:
    """Add each source's ``wanted`` token count, ``n_blocks`` per epoch, and ``quota`` of slots.

    Each source owns ``quota`` consecutive sampling indices (tickets), starting at ``first_ticket``.
    """
    remainder_expr = "wanted % greatest(source_size, 1)"
    quota_expr = f"wanted div greatest(source_size, 1) * n_blocks + ({remainder_expr} + {block_length - 1}) div {block_length}"
    quotas = (
        targets.withColumn("wanted", F.round("target").cast("long"))
        .withColumn(
            "n_blocks", expr(f"(source_size + {block_length - 1}) div {block_length}")
        )
        .withColumns({"quota": expr(quota_expr), "place": uniform("source")})
    )
    quota_offsets = with_running_total(quotas, [], "place", ["source"], col("quota"))
    return quota_offsets.withColumnRenamed("before", "first_ticket").drop(
        "place", "total"
    )


def _draw_counts(
    sources: DataFrame, n_sources: int, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``(shard, source, count)``: a multinomial draw per shard, conditioned on the totals matching the quotas.

    Every slot samples one of the sources' tickets, without replacement. Unconditioned draws would let a source
    miss its target or exceed its epoch limit.
    """
    bucket_width = max(1, math.ceil(n_slots / max(LOOKUP_RANGES, n_sources)))
    ticket = permute_index(col("id"), lit(max(n_slots, 1)), lit(seed))
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = sources.sparkSession.range(0, n_slots, 1, n_partitions).withColumn(
        "ticket", ticket
    )
    draws = draws.selectExpr(
        f"int(id div {shard_blocks}) AS shard",
        "ticket",
        f"ticket div {bucket_width} AS range",
    )
    buckets = expr(
        f"sequence(first_ticket div {bucket_width}, (first_ticket + quota - 1) div {bucket_width})"
    )
    source_range = struct("source", "first_ticket", "quota")
    range_lookup = sources.filter("quota > 0").select(
        explode(buckets).alias("owned"), source_range.alias("owner")
    )
    join_condition = expr(
        "range <=> owned AND (ticket - owner.first_ticket BETWEEN 0 AND owner.quota - 1) IS TRUE"
    )
    return (
        draws.join(broadcast_if_small(range_lookup), join_condition)
        .groupBy("shard", "owner.source")
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_length: int, seed: int
) -> DataFrame:
    """Return ``(shard, slot, source, epoch, block, filled)``. A source's partial block stays last in each epoch."""
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("shard"))
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered_slots = (
        counts.withColumn("so_far", running_count)
        .repartition(n_partitions, "shard", "source")
        .join(broadcast_if_small(sources), "source")
        .withColumn("number", explode(expr("sequence(so_far - count, so_far - 1)")))
        .withColumns(
            {"epoch": expr("number div n_blocks"), "place": expr("number % n_blocks")}
        )
    )
    epoch_tokens = "least(source_size, wanted - epoch * source_size)"
    position = col("place")
    n_full_blocks = expr(f"{epoch_tokens} div {block_length}")
    permuted_block = permute_index(
        position, n_full_blocks, xxhash64(lit(seed), "first_ticket", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source", "number"), "source", "number"
    )
    return numbered_slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source",
        "epoch",
        coalesce(
            when(position < n_full_blocks, permuted_block), position, lit(0)
        ).alias("block"),
        expr(
            f"least({block_length}, {epoch_tokens} - place * {block_length}) AS filled"
        ),
    )


def _slice_tokens(text: Column, pattern: str) -> Column:
    """Return the tokens of each of a row's ``parts``.

    The one-element array binds the tokens to a lambda variable, so that the text is tokenised only once.
    """

    def slice_parts(tokens: Column) -> Column:
        return transform(
            "parts", lambda part: F.slice(tokens, part["start"] + 1, part["tokens"])
        )

    return transform(array(regexp_extract_all(text, lit(pattern), 0)), slice_parts)[0]
