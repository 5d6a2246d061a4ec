"""Detect credentials in documents: high-recall regexes find candidates, and a random forest removes false positives."""

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm.rows import row_key, distinct_keyed_rows, seeded_sample
from tickertone.llm.secret_features import Vocabulary, compute_out_of_fold_features
from tickertone.sources.files import Location
from tickertone.workspace import materialize, create_scratch_dir

SECRET_NAME_PATTERN = r"(?i:password|passwd|pwd|secret|token|key|credential)"
ASSIGNED_VALUE_PATTERN = r"""["']?[ \t]*(?::=|=>|[:=])[ \t]*["']?([^\s"',;]{6,})"""
# Patterns for possible credentials. Each has exactly one capture group, for the value.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s([A-Za-z0-9+/=\s]{40,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    # Anchored to the start of the identifier to avoid rescanning long identifiers.
    "assignment": rf"(?<![\w-])(?=[\w-]*?{SECRET_NAME_PATTERN})[\w-]+{ASSIGNED_VALUE_PATTERN}",
    "long_token": r"((?:[A-Za-z0-9+/_-]{20,})(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}
# Matches the same texts as RULES, but is compatible with RE2, which doesn't support lookaround.
CANDIDATE_PATTERN = "|".join(
    (
        RULES | {"assignment": rf"{SECRET_NAME_PATTERN}[\w-]*{ASSIGNED_VALUE_PATTERN}"}
    ).values()
)
CONTEXT_CHARACTERS = 60
# Fraction of features considered per split. Some secret types show in only one feature, which a smaller subset would miss.
FEATURE_SUBSET_FRACTION = "0.5"
CONTEXT_COLUMNS = ("path", "before", "value", "after")


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per match of ``RULES`` in the full texts, for manual labelling or scoring by the model.

    Each row has the document's ``key``, the ``rule``, character offsets ``start`` and ``end``, and the
    ``CONTEXT_COLUMNS``. Candidates don't overlap; the leftmost match takes precedence.
    """
    texts = docs.select(
        row_key(docs, id_col).alias("key"),
        coalesce(col(path_col), lit("")).alias("path"),
        make_valid_utf8(text_col).alias("text"),
    )
    match_schema = StructType.fromDDL(
        ", ".join(
            [
                "rule string, start int, end int",
                *map("{} string".format, CONTEXT_COLUMNS),
            ]
        )
    )
    output_schema = StructType([texts.schema["key"], *match_schema])
    arrow_schema = to_arrow_schema(output_schema)
    combined_regex = "|".join(RULES.values())
    rule_names = list(RULES)

    def build_candidate(row: dict, match: re.Match) -> dict:
        start, end = match.span(match.lastindex)
        before = row["text"][
            max(0, min(match.start(), start - CONTEXT_CHARACTERS)) : start
        ]
        after = row["text"][end : end + CONTEXT_CHARACTERS]
        match_info = {
            "rule": rule_names[match.lastindex - 1],
            "start": start,
            "end": end,
        }
        return (
            row
            | match_info
            | {"before": before, "value": match[match.lastindex], "after": after}
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(combined_regex, re.ASCII)
        for batch in batches:
            # Prefilter with RE2: it rules out most documents much faster than Python's re, but can't list all matches.
            rows = batch.filter(
                pc.match_substring_regex(batch["text"], CANDIDATE_PATTERN)
            ).to_pylist()
            candidates = [
                build_candidate(row, match)
                for row in rows
                for match in pattern.finditer(row["text"])
            ]
            yield pa.RecordBatch.from_pylist(candidates, arrow_schema)

    return texts.mapInArrow(scan_batches, output_schema)


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier: a fitted vocabulary for feature extraction and a random forest trained on those features."""

    vocabulary: Vocabulary
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        sample_rows: int = 10_000,
        num_trees: int = 32,
        max_depth: int = 8,
        seed: int = 0,
    ) -> "SecretModel":
        """Train on at most ``sample_rows`` distinct findings, which need the ``CONTEXT_COLUMNS`` and ``is_secret``.

        Null strings are treated as empty and rows with a null label are ignored. Unless both classes are present, no
        forest is trained and every candidate counts as a secret. The model doesn't depend on partitioning or row order.
        """
        labelled = findings.where(col("is_secret").isNotNull())
        labelled = labelled.select(
            *_context_columns(), col("is_secret").cast("boolean")
        ).distinct()
        sample = seeded_sample(
            materialize(labelled, "findings"), sample_rows, seed, labelled.columns
        ).collect()
        vocabulary = Vocabulary.learn(sample)
        if len({row.is_secret for row in sample}) < 2:
            return cls(vocabulary, None)
        features = compute_out_of_fold_features(sample)
        labels = [float(row.is_secret) for row in sample]
        training_data = findings.sparkSession.createDataFrame(
            pa.table({"features": features, "label": labels})
        )
        # Bootstrap sampling depends on partitioning, so keep the bounded sample in a single partition.
        training_data = training_data.coalesce(1).withColumn(
            "features", array_to_vector("features")
        )
        # Save and reload to drop the training summary, which references the session and so isn't always serializable.
        model_path = (
            f"{create_scratch_dir(findings.sparkSession, 'secret-model')}/forest"
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy=FEATURE_SUBSET_FRACTION,
            seed=seed,
        )
        classifier.fit(training_data).save(model_path)
        return cls(vocabulary, RandomForestClassificationModel.load(model_path))

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add or replace the ``probability`` that each candidate is a real secret. Requires the ``CONTEXT_COLUMNS``."""
        if self.forest is None:
            return candidates.withColumn("probability", lit(1.0))
        vocabulary = self.vocabulary

        @arrow_udf("array<double>")
        def extract_features(
            path: pa.Array, before: pa.Array, value: pa.Array, after: pa.Array
        ) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in (path, before, value, after)))
            return pa.array(
                [vocabulary.features(*row) for row in rows], pa.list_(pa.float64())
            )

        vectors = array_to_vector(extract_features(*_context_columns()))
        featurized = candidates.select(
            struct("*").alias("row"), vectors.alias("features")
        )
        scored_row = col("row").withField(
            "probability", vector_to_array(col("probability"))[1]
        )
        return (
            self.forest.transform(featurized)
            .select(scored_row.alias("row"))
            .select("row.*")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        Location(spark, f"{model_dir}/vocabulary.json").write_bytes(
            json.dumps(asdict(self.vocabulary)).encode()
        )
        if self.forest is not None:
            self.forest.save(f"{model_dir}/forest")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SecretModel":
        vocabulary = Vocabulary(
            **json.loads(Location(spark, f"{model_dir}/vocabulary.json").read_bytes())
        )
        forest_dir = Location(spark, f"{model_dir}/forest")
        return cls(
            vocabulary,
            (
                RandomForestClassificationModel.load(forest_dir.path)
                if forest_dir.exists()
                else None
            ),
        )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return the distinct input rows, with every secret that :func:`scan_secrets` detects replaced by ``mask``."""
    findings = _findings_by_key(
        docs, model, threshold, id_col, text_col, path_col
    ).where("size(secrets) > 0")
    text = col("row")[text_col]
    segment_starts = array_prepend(col("secrets.end"), 0)
    segment_ends = array_append(col("secrets.start"), length(text))
    masked = array_join(
        zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: substring(text, start + 1, end - start),
        ),
        mask,
    )
    redacted_row = col("row").withField(text_col, coalesce(masked, text))
    return (
        distinct_keyed_rows(docs, id_col)
        .join(findings, "key", "left")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return each document's id, ``n_candidates`` and ``secrets``, the candidates scoring at least ``threshold``.

    Secrets are listed in text order as (start, end, rule, probability), without their values. Null and empty texts have
    no secrets, a null path is treated as empty, and ids may be null. Exact duplicate rows are reported once. Other
    columns are ignored, and empty input returns no rows. Texts of any length are scanned in full and never shuffled.
    """
    docs = docs.select(id_col, text_col, path_col)
    findings = _findings_by_key(docs, model, threshold, id_col, text_col, path_col)
    keys = docs.select(row_key(docs, id_col).alias("key")).distinct()
    return keys.join(findings, "key", "left").select(
        col("key.id").alias(id_col),
        zeroifnull("n_candidates").alias("n_candidates"),
        coalesce("secrets", array()).alias("secrets"),
    )


def _findings_by_key(
    docs: DataFrame, model: SecretModel, threshold: float, *columns: str
) -> DataFrame:
    scored = model.judge(find_candidates(docs, *columns))
    grouped = scored.groupBy("key").agg(
        collect_set(struct("start", "end", "rule", "probability")).alias("all")
    )
    secrets = sort_array(
        F.filter("all", lambda finding: finding["probability"] >= threshold)
    )
    return grouped.select(
        "key", size("all").alias("n_candidates"), secrets.alias("secrets")
    )


def _context_columns() -> list[Column]:
    return [coalesce(col(name), lit("")).alias(name) for name in CONTEXT_COLUMNS]
