"""Test WARC archives: lossless round trips, payloads that look like records, and corrupt files."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from callstrata.llm.corpus import read_table
from callstrata.llm.queries import archived_pages
from callstrata.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PAGES = "page_id long, url string, html string"


def record(payload, declared_length=None):
    content_length = len(payload) if declared_length is None else declared_length
    return (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (content_length, payload)
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path, gzip_level
):
    long_text = random.Random(0).randbytes(300_000).hex()
    rows = [
        (-1, "http://a/é", "é😀"),
        (2, "http://b/\r\nWARC-Type: x", "é😀"),
        (3, None, None),
        (4, "u", ""),
    ]
    rows += [
        (5, "u", record(b"inner").decode() * 9),
        (6, "u", long_text),
        (6, "u", long_text),
        (None, "u", "lost"),
    ]
    archive_dir = str(tmp_path / "the crawl")
    files_df = write_archives(
        with_conflicting_columns(make_df(spark, rows, PAGES)),
        archive_dir,
        gzip_level=gzip_level,
    )
    assert sum(file.records for file in files_df.collect()) == 6

    records_df = read_archives(spark, archive_dir, split_bytes=40_000)
    assert collect_sorted_rows(records_df, "page_id", "url", "payload") == [
        (-1, "http://a/é", None),
        (2, "http://b/%0D%0AWARC-Type: x", "é😀".encode()),
        (3, None, None),
        (4, "u", b""),
        (5, "u", rows[4][2].encode()),
        (6, "u", long_text.encode()),
    ]
    columns = "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    resolved_rows = collect_sorted_rows(resolve_revisits(records_df), *columns)
    assert resolved_rows[:4] == [
        (-1, "revisit", 2, 6, digest("é😀".encode())),
        (2, "response", None, 6, digest("é😀".encode())),
        (3, "revisit", 4, 0, digest(b"")),
        (4, "response", None, 0, digest(b"")),
    ]


def test_archive_is_standard_gzip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = make_df(spark, [(1, "http://a/", "hi"), (2, "http://b/", "hi")], PAGES)
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        datetime(2026, 1, 2, tzinfo=UTC),
        min_revisit_bytes=3,
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\n")
        == content.count(b"WARC-Date: 2026-01-02T00:00:00Z\r\n")
        == 2
    )
    assert content.endswith(b"Content-Length: 2\r\n\r\nhi\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "out"))


@pytest.mark.parametrize("split_bytes", [37, 500, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    # Adversarial input: whole archives as payloads, and a fake header whose record ends on a real record boundary.
    plain_payloads = [
        b"first",
        record(b"inner") * 30,
        record(b"rejoins")[:-4],
        record(b"", 10**15),
        b"WARC/1.0\r\n",
        b"last",
    ]
    gzip_payloads = [
        b"zipped",
        gzip.compress(record(b"inner")) * 20,
        b"\x1f\x8b\x08" * 50,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, plain_payloads)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(payload), 0) for payload in gzip_payloads)
    )
    (tmp_path / "c.warc").touch()
    records = collect_sorted_rows(
        read_archives(spark, str(tmp_path), split_bytes),
        "path",
        "offset",
        "record_type",
        "payload",
    )
    assert [row[2:] for row in records] == [
        ("resource", payload) for payload in plain_payloads + gzip_payloads
    ]


def test_truncated_record_raises_if_strict_and_otherwise_skips_rest_of_file(
    spark, tmp_path
):
    # Deliberately corrupt: the second record is truncated.
    (tmp_path / "a.warc").write_bytes(
        record(b"good") + record(b"x" * 500)[:300] + record(b"beyond")
    )
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), 50, strict=False), "payload"
    ) == [(b"good",)]
    with pytest.raises(
        PythonException, match=f"no record starts at byte {len(record(b'good'))}"
    ):
        read_archives(spark, str(tmp_path), 50).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, [], PAGES), str(tmp_path / "out")).count() == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).count() == 0


def test_sample_round_trip_is_lossless(spark, small_sample):
    pages = collect_sorted_rows(
        read_table(spark, small_sample, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, len(html.encode()), digest(html.encode())) for page_id, html in pages
    ]
    assert (
        collect_sorted_rows(
            archived_pages(spark, small_sample),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
