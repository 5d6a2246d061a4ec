"""Tests for writing and reading WARC archives. All pages and file corruptions are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from tests.llm.support import generate_text, sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tickertone.llm.queries import archived_pages
from tickertone.llm.warc import ArchiveLayout, read_archive, write_archive
from tickertone.sources.files import Location

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=12_000)
ROWS = [
    (n, f"http://{'hot' if n % 3 else n}.example/{n % 7}", generate_text(n % 150, 100))
    for n in range(200)
]


def read_archive_bytes(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def expected_listing(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]


def collect_archive_listing(spark, folder):
    return collect_sorted_rows(archived_pages(spark, str(folder)).drop("url", "file"))


def test_sample_pages_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in sample_rows(sample_dir, "pages")]
    assert collect_archive_listing(spark, sample_dir) == expected_listing(rows)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (-3, None, None),
        (2, "a b\r\nWARC-Type: x", ""),
        (1, "ü" * 999, "\r\n\r\nWARC/1.1\r\n\0é"),
        (0, "", None),
    ]
    rows += [(7, "long", "x" * 3_000_000), (8, "long", "x" * 3_000_000)]
    with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_archive_listing(spark, tmp_path) == expected_listing(rows)


def test_files_are_sorted_size_limited_and_independent_of_partitioning(spark, tmp_path):
    manifest = (
        write_archive(
            make_df(spark, PAGE_SCHEMA, ROWS), f"{tmp_path}/a", layout=SMALL_LAYOUT
        )
        .orderBy("name")
        .collect()
    )
    write_archive(
        make_df(spark, PAGE_SCHEMA, ROWS[::-1]).repartition(5),
        f"file://{tmp_path}/b",
        layout=SMALL_LAYOUT,
    )
    files = read_archive_bytes(tmp_path / "a")
    assert files == read_archive_bytes(tmp_path / "b") and not list(
        tmp_path.rglob("*.open")
    )
    assert [(row.name, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert (
        2 < len({row.shard for row in manifest}) < len(manifest)
        and max(map(len, files.values())) <= 12_000
    )
    lines = b"".join(map(gzip.decompress, files.values())).decode().splitlines()
    urls = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
    assert urls == sorted(url for _, url, _ in ROWS)
    first_member = zlib.decompressobj(31).decompress(files[manifest[0].name])
    assert (
        first_member.count(b"WARC/1.1\r\n") == 1
        and b"WARC-Type: warcinfo" in first_member
    )


def test_urls_with_long_common_prefix_are_sorted_and_not_truncated(spark, tmp_path):
    rows = [
        (n, f"http://long.example/{'a' * 300}/{n * 37 % 200:03d}", html)
        for n, _, html in ROWS
    ]
    manifest = (
        write_archive(
            make_df(spark, PAGE_SCHEMA, rows), str(tmp_path), layout=SMALL_LAYOUT
        )
        .orderBy("name")
        .collect()
    )
    lines_by_file = (
        gzip.decompress(content).decode().splitlines()
        for content in read_archive_bytes(tmp_path).values()
    )
    urls_by_file = [
        [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
        for lines in lines_by_file
    ]
    assert [url for urls in urls_by_file for url in urls] == sorted(
        url for _, url, _ in rows
    )
    assert [(row.first_key, row.last_key) for row in manifest] == [
        (urls[0], urls[-1]) for urls in urls_by_file
    ]
    assert len({row.shard for row in manifest}) > 2
    assert (
        read_archive(spark, str(tmp_path)).filter("record_type = 'revisit'").count()
        == 50
    )


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        (3, "u", "larger"),
        (3, "u", "larger"),
        (3, "u", "another"),
    ]
    rows += [(4, "v", "larger"), (None, "w", "larger")]
    write_archive(make_df(spark, PAGE_SCHEMA, rows), str(tmp_path), revisit_min_bytes=5)
    records_df = read_archive(spark, str(tmp_path))
    original_id = records_df.filter("url = 'v'").first().record_id
    assert original_id.endswith(":4>") and len(
        set(collect_sorted_rows(records_df, "record_id"))
    ) == len(rows)
    assert collect_sorted_rows(records_df, "payload", "url", "refers_to") == [
        *[(None, "u", original_id)] * 2,
        (b"another", "u", None),
        (b"larger", "v", None),
        (b"larger", "w", None),
        *[(b"tiny", "u", None)] * 2,
    ]


def test_archive_is_unreadable_before_manifest_commit_and_immutable_after(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    pages_df = make_df(spark, PAGE_SCHEMA, ROWS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", raise_interrupted)
        write_archive(pages_df, str(tmp_path), layout=SMALL_LAYOUT)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    uncommitted_files = read_archive_bytes(tmp_path)
    write_archive(pages_df, str(tmp_path), layout=SMALL_LAYOUT)
    assert read_archive_bytes(tmp_path) == uncommitted_files and read_archive(
        spark, str(tmp_path)
    ).count() == len(ROWS)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    ("old", "new", "error"), [(b"hello", b"jello", "damaged"), (b"", b"", "differs")]
)
def test_detects_modified_files(spark, tmp_path, old, new, error):
    write_archive(make_df(spark, PAGE_SCHEMA, [(1, "u", "hello")]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(old, new))
    )
    with pytest.raises(Exception, match=error):
        read_archive(spark, str(tmp_path)).count()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(make_df(spark, PAGE_SCHEMA, []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
