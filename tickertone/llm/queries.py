"""Predefined corpus jobs ``(spark, data_dir) -> DataFrame``, each processing a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    substring_index,
)

from tickertone.llm.chat_format import format_chats
from tickertone.llm.collocations import mine_collocations
from tickertone.llm.decontamination import mark_contamination
from tickertone.llm.license_templates import load_standard_templates
from tickertone.llm.licenses import scan_licenses
from tickertone.llm.line_dedup import deduplicate_lines
from tickertone.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from tickertone.llm.neighbours import VectorIndex
from tickertone.llm.quality import fit_quality_model
from tickertone.llm.repair import repair_conversations, repaired_turns
from tickertone.llm.secret_scan import SecretModel, scan_secrets
from tickertone.llm.sharding import interleave_into_shards
from tickertone.llm.simhash import near_duplicates
from tickertone.llm.warc import read_archive, write_archive
from tickertone.sources.tables import table_path
from tickertone.workspace import materialize, create_scratch_dir

NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
BENCHMARK_WINDOW = 13
CONTAMINATED_PERCENT = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 16


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS == 0


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality classifier on the labels outside the holdout set and score all documents."""
    return fit_quality_model(docs, labels.filter(~held_out())).score(
        docs, QUALITY_THRESHOLD
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back the record metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    write_archive(read(spark, data_dir, "pages"), archive_dir)

    def extract_page_id(record_id_col: str) -> Column:
        return regexp_extract(record_id_col, r":(-?\d+)>$", 1).try_cast("long")

    return read_archive(spark, archive_dir, with_payloads=False).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "url",
        "file",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the query vector itself."""
    vectors = read(spark, data_dir, "embeddings")
    return (
        VectorIndex.build(vectors)
        .search(
            vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
        )
        .neighbours
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    return build_standard_mix(
        read(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).usage()


def mixed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mix as shards of 1024-word blocks."""
    return build_standard_mix(
        read(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).blocks()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    scored = with_quality_scores(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    components = near_duplicates(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license texts and notices in each document, best match first."""
    return scan_licenses(
        read(spark, data_dir, "documents"), load_standard_templates(spark)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and matching spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(
        docs, read(spark, data_dir, "benchmark"), BENCHMARK_WINDOW, CONTAMINATED_PERCENT
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 stratified shards of equal row count, and report each document's size and checksum."""
    content = coalesce(col("text"), lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return interleave_into_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of two."""
    deduplicated = deduplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, among phrases of two to five words that occur at least 100 times."""
    return mine_collocations(
        read(spark, data_dir, "documents"), top=2000, min_count=100, max_words=5
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's fault counts and its turns after the minimum-cost repair to alternating roles."""
    return repair_conversations(read(spark, data_dir, "conversations"))


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as 512-word training windows, with the assistant's messages as targets."""
    return format_chats(read(spark, data_dir, "conversations"))


def repaired_chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`chat_windows`, but repair the conversations first so that user and assistant always alternate."""
    return format_chats(
        materialize(
            repaired_turns(repaired_conversations(spark, data_dir)), "repaired-turns"
        )
    )


def detect_document_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train a random forest on ``findings`` and return each document's candidate count and detected secret spans."""
    results = scan_secrets(docs, SecretModel.fit(findings))
    return results.select(
        "doc_id", "n_candidates", size("secrets").alias("n_secrets"), "secrets"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`detect_document_secrets` on the documents, training on the labelled ``findings`` table."""
    return detect_document_secrets(
        read(spark, data_dir, "documents"), read(spark, data_dir, "findings")
    )
