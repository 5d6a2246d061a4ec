"""Build training shards from raw documents: quality filtering, near-deduplication, decontamination, mixing, sharding.

Each stage consumes the full output of the previous one. Stages accept nulls in any column, duplicate rows and empty
tables, as documented by their operators, and read texts of any length without truncation. They return the columns of
``documents``, to which the last stage adds two; any other columns are dropped.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickertone.llm import queries
from tickertone.llm.decontamination import mark_contamination
from tickertone.llm.sharding import interleave_into_shards
from tickertone.llm.simhash import drop_near_duplicates
from tickertone.workspace import materialize, materialized

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no training labels, all documents are kept.

    Null and empty texts have no features, so they all get the same prediction, determined by the classifier's bias term.
    """
    scored_df = queries.with_quality_scores(
        docs.select(OUTPUT_COLUMNS), queries.read(spark, sf_dir, "labels")
    )
    return scored_df.filter("predicted = 1").select(OUTPUT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(OUTPUT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items. Texts with no words are kept."""
    benchmark_df = queries.read(spark, sf_dir, "benchmark")
    flagged_df = mark_contamination(
        docs.select(OUTPUT_COLUMNS),
        benchmark_df,
        queries.BENCHMARK_WINDOW,
        queries.CONTAMINATED_PERCENT,
    )
    return flagged_df.filter("NOT contaminated").select(OUTPUT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to meet each source's target word count. Texts with no words are dropped."""
    mixed_df = queries.build_standard_mix(docs.select(OUTPUT_COLUMNS)).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, so that all shards have the same mixture."""
    return interleave_into_shards(docs.select(OUTPUT_COLUMNS), queries.NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next one is materialized."""
    docs = queries.read(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in upstream_stages:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                materialized(stage(spark, docs, sf_dir), name)
            )
    with cleanup_stack:
        return materialize(last_stage(spark, docs, sf_dir), last_name)
