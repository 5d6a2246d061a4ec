"""Read and write sorted, sharded WARC archives. The output bytes are deterministic for a given set of pages.

Each task writes to a temporary file and renames it on completion. Writes are idempotent: retried or speculative tasks
produce the same bytes under the same names, so it doesn't matter which attempt commits. The manifest is renamed into
place last and readers open only the files it lists, so an archive is published atomically.
"""

import gzip
import hashlib
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm.rows import uniform, with_group_aggregate
from tickertone.llm.warc_format import RECORD_FIELDS, CaptureMetadata, parse_records
from tickertone.sources.files import Location
from tickertone.workspace import collect_bounded, materialize

MANIFEST = "_manifest"
MANIFEST_FIELDS = "shard int, name string, records long, bytes long, sha256 string, first_key string, last_key string"
MAX_SHARDS = 16_384
SAMPLES_PER_SHARD = 32
HEADER_BYTES = 400
BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard size, file size and compression settings for an archive.

    A shard is the URL range written by one task. It holds about ``shard_bytes`` before compression, or more if needed
    to stay within ``MAX_SHARDS``. Each file holds at most ``file_bytes`` after compression, unless a single record
    exceeds that limit.
    """

    shard_bytes: int = 16 << 20
    file_bytes: int = 1_000_000_000
    compression_level: int = 6


def write_archive(
    pages: DataFrame,
    path: str,
    capture: CaptureMetadata = CaptureMetadata(),
    layout: ArchiveLayout = ArchiveLayout(),
    revisit_min_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one gzipped record per row, sorted by URL and integer id, and return the file manifest.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the row with the largest id is written as a
    response and the others as revisit records that refer to it. A null payload is written as empty and a null URL as
    ``about:blank``. A row with a null id is always a response. Each duplicate row gets its own record with a unique
    id, other columns are ignored, and empty input gives an empty manifest.
    ``path`` must be accessible to PyArrow on the executors and must not already contain an archive.
    """
    spark = pages.sparkSession
    folder = Location(spark, path)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds an archive.")
    records = pages.select(
        col(id_col).cast("long").alias("id"),
        make_valid_utf8(url_col).alias("url"),
        coalesce(col(payload_col).cast("binary"), lit(b"")).alias("payload"),
    )
    sort_key = ("coalesce(url, '') AS key", "coalesce(id, xxhash64(payload)) AS tie")
    records = records.selectExpr("*", *sort_key)
    digests = records.withColumns(
        {"sha1": unhex(sha1("payload")), "bytes": length("payload").cast("long")}
    )
    digests = materialize(digests.drop("payload"), "payload-digests")

    bounds = _shard_bounds(digests, layout.shard_bytes)
    # Each revisit marker sorts just before its page. This avoids a join, which would shuffle the payloads again.
    sorted_records = (
        records.unionByName(
            _find_revisits(digests, revisit_min_bytes), allowMissingColumns=True
        )
        .withColumn("shard", _shard_id_column(bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", "tie", asc_nulls_first("payload"), "url")
    )
    folder.create_folder()
    folder_uri = _resolve_folder_uri(folder)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_FIELDS))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                folder_uri,
                shard,
                _build_page_records(shard_rows, capture),
                capture,
                layout,
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    temp_manifest = folder / f"{MANIFEST}-{uuid.uuid4().hex}.open"
    sorted_records.mapInArrow(write_partition, MANIFEST_FIELDS).write.parquet(
        temp_manifest.path
    )
    temp_manifest.move_to(folder / MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest: one row per file, with its size, checksum and URL range."""
    return spark.read.schema(MANIFEST_FIELDS).parquet(f"{path}/{MANIFEST}")


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive's response and revisit records, streaming file by file. Revisits have a null ``payload``.

    The read fails if a file's size or record count doesn't match the manifest, or if a record fails its digest check.
    """
    manifest = read_manifest(spark, path)
    folder_uri = _resolve_folder_uri(Location(spark, path))
    spark_schema = StructType.fromDDL(f"file string, {RECORD_FIELDS}")
    spark_schema = StructType(
        [field for field in spark_schema if with_payloads or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(folder_uri, entry):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + HEADER_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, spark_schema
    )


def _shard_bounds(digests: DataFrame, shard_bytes: int) -> list[tuple[str, int]]:
    """Compute the starting sort key of each shard after the first, from a hash-based, size-weighted sample.

    Spark's range partitioner samples non-deterministically, which would move records between files across runs.
    """
    weight = col("bytes") + HEADER_BYTES
    total_bytes = digests.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    sample_size = num_shards * SAMPLES_PER_SHARD
    sampled = (
        digests.where(uniform("key", "tie") * total_bytes < weight * sample_size)
        .select("key", "tie")
        .distinct()
    )
    sample = sorted(
        map(
            tuple, collect_bounded(sampled, 2 * sample_size + 1000, "sampled sort keys")
        )
    )
    return sorted(
        {
            sample[len(sample) * shard // num_shards]
            for shard in range(1, num_shards)
            if sample
        }
    )


def _shard_id_column(bounds: list[tuple[str, int]]) -> Column:
    @arrow_udf("int")
    def find_shard(keys: pa.Array, ties: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_right(bounds, pair)
                for pair in zip(keys.to_pylist(), ties.to_pylist())
            ],
            pa.int32(),
        )

    return find_shard("key", "tie")


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    eligible = digests.where(col("id").isNotNull() & (col("bytes") >= min_bytes))
    matched = with_group_aggregate(
        eligible, "sha1", ["id"], "original", F.max, struct("id", "url")
    )
    return matched.where("id != original.id").select("key", "tie", "sha1", "original")


def _build_page_records(
    rows: Iterable[dict], capture: CaptureMetadata
) -> Iterator[tuple[str, bytes]]:
    for (key, _), key_rows in groupby(rows, itemgetter("key", "tie")):
        originals = {}
        for row, duplicates in groupby(key_rows):
            if row["payload"] is None:
                originals[row["sha1"]] = row["original"]
                continue
            original = (
                originals.get(hashlib.sha1(row["payload"]).digest())
                if originals
                else None
            )
            for copy_index, _ in enumerate(duplicates):
                yield key, capture.page_record(
                    row["id"], row["url"], row["payload"], original, copy_index
                )


def _write_shard(
    folder_uri: str,
    shard: int,
    records: Iterator[tuple[str, bytes]],
    capture: CaptureMetadata,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write records to size-limited rolling files, one gzip member per record, and yield their manifest entries."""

    def compress(record: bytes) -> bytes:
        return zlib.compress(
            record, layout.compression_level, wbits=16 + zlib.MAX_WBITS
        )

    fs, folder = _resolve_filesystem(folder_uri)
    members = ((key, compress(record)) for key, record in records)
    key, member = next(members, (None, None))
    for file_index in count():
        if member is None:
            return
        name = f"{capture.collection}-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}.open"
        warcinfo = compress(capture.file_record(name))
        entry = {"shard": shard, "name": name, "records": 0, "first_key": key}
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(warcinfo)
            while member is not None and (
                not entry["records"] or size + len(member) <= layout.file_bytes
            ):
                size += stream.write(member)
                checksum.update(member)
                entry.update(records=entry["records"] + 1, last_key=key)
                key, member = next(members, (None, None))
        fs.move(temp_path, f"{folder}/{name}")
        yield entry | {"bytes": size, "sha256": checksum.hexdigest()}


def _read_file(folder_uri: str, entry: dict) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(folder_uri)
    path = f"{folder}/{entry['name']}"
    record_count = 0
    with fs.open_input_stream(path, compression=None) as raw, gzip.GzipFile(
        fileobj=raw, mode="rb"
    ) as stream:
        for record_count, record in enumerate(parse_records(stream), 1):
            yield record | {"file": entry["name"]}
    if (record_count, fs.get_file_info(path).size) != (
        entry["records"],
        entry["bytes"],
    ):
        raise ValueError(f"{entry['name']} differs from the manifest.")


def _resolve_folder_uri(folder: Location) -> str:
    return folder.mounted_path() or folder.qualified_path().replace(
        "s3a://", "s3://", 1
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return (LocalFileSystem(), uri) if uri.startswith("/") else FileSystem.from_uri(uri)
