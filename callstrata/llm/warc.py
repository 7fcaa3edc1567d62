"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore only report
candidates, each with the offset at which its successor would start. The real records are those reachable along this
chain from the start of the file. They are found by pointer jumping, first within each split and then across splits.

Tasks open the files through PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callstrata.llm.corpus import deduplicate_by_key
from callstrata.llm.warc_records import (
    SplitReader,
    parse_record,
    payload_digest,
    render_record,
)
from callstrata.operators.joins import join_dimension
from callstrata.session import get_shuffle_partitions
from callstrata.sources.files import create_new_folder
from callstrata.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_with_metrics,
)

RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_id string, url string, date string, "
    "page_id long, payload_digest string, payload_bytes long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SPLIT_SCHEMA = "path string, size long, start long, stop long"


@keeps_only_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder and return each file's ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id is written as a response and the others as revisits of it. A null
    URL is written as an empty string. Null and duplicate ids are handled by ``deduplicate_by_key``. Other columns are
    ignored.

    Each task writes one temporary file and renames it on completion, so a retried task overwrites its own output.
    """
    folder = create_new_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select("page_id", "url", payload)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (fs, fs_path), n_records = (
            TaskContext.get(),
            FileSystem.from_uri(folder),
            0,
        )
        name = (
            f"part-{task.partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
        )
        temp_path = f"{fs_path}/_{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for batch in chain([first_batch], batches):
                n_records += batch.num_rows
                for page in batch.to_struct_array():
                    file.write(
                        render_record(*_build_record(date, **page.as_py()), gzip_level)
                    )
        fs.move(temp_path, f"{fs_path}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [n_records]})

    revisits = materialise(
        _find_revisits(pages.where(length("payload") >= min_revisit_bytes))
    )
    return pages.join(revisits, "page_id", "left").mapInArrow(
        write_partition, "path string, records long"
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 2**23, strict: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives in a folder as one row per record, using ``RECORDS_SCHEMA``.

    Revisits have a null ``payload`` and ``payload_bytes`` and use the digest in their header; other digests are
    computed. Missing or empty fields are null. If a file's record chain breaks before the end of the file, the read
    fails in ``strict`` mode and otherwise returns the records before the break. Empty files and folders yield no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("_metadata.file_path", "length")
        .toDF("path", "size")
    )
    starts = explode(sequence(lit(0).cast("long"), col("size") - 1, lit(split_bytes)))
    splits = files.where(col("size") > 0).withColumn("start", starts)
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "size"))
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, reader in _open_splits(batches):
            offsets, successors = split["offsets"], split["successors"]
            reached, exits = jump_pointers(
                np.array(offsets, np.int64),
                np.array(successors, np.int64),
                split["entry"],
            )
            end = exits[reached].max(initial=split["entry"])
            if strict and end < split["stop"]:
                raise ValueError(
                    f"{split['path']} is damaged: no record starts at byte {end}"
                )
            rows = [
                _record_to_row(
                    split["path"], offsets[i], reader.record(offsets[i], successors[i])
                )
                for i in reached
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        _verified_splits(splits, split_bytes)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read, RECORDS_SCHEMA)
    )


@keeps_only_result
def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit with its response's ``payload_bytes`` and page id (``refers_to``), and drop ``payload``."""
    records = materialise(records.drop("payload"))
    responses = records.where(col("record_type") == "response").select(
        "record_id", "page_id", "payload_bytes"
    )
    resolved = join_dimension(
        records, responses.toDF("refers_to_id", "refers_to", "_bytes"), "refers_to_id"
    )
    return resolved.withColumn(
        "payload_bytes", coalesce("payload_bytes", "_bytes")
    ).drop("_bytes")


def jump_pointers(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidates reachable from offset ``entry``, and the end offset of every candidate's chain.

    ``offsets`` must be sorted.
    """
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jumps = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    reached = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reached[jumps[reached]] = True
        jumps = jumps[jumps]
    return np.flatnonzero(reached), successors[jumps]


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return each duplicate's ``page_id`` and its ``original``, the page with the same payload and the largest id."""
    digests = materialise(
        pages.select("page_id", "url", unhex(sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = join_dimension(digests, groups.where(col("n") > 1), "digest", "inner")
    return duplicates.where(col("page_id") != col("original.page_id")).select(
        "page_id", "original"
    )


def _build_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: dict | None
) -> tuple[dict, bytes]:
    """Build the header fields and content block of a page's WARC record."""

    def make_record_id(target_page_id: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'page:{target_page_id}@{date}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = date
    return fields, _HTTP_HEADER % len(payload) + (b"" if original else payload)


def _record_to_row(path: str, offset: int, record: bytes) -> dict:
    fields, payload = parse_record(record)
    page_id = fields.get("warc-page-id", "")
    is_revisit = fields.get("warc-type") == "revisit"
    header_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "path": path,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri") or None,
        "date": fields.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload_digest": header_digest if is_revisit else payload_digest(payload),
        "payload_bytes": None if is_revisit else len(payload),
        "payload": None if is_revisit else payload,
    }


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, SplitReader]]:
    for batch in batches:
        for split in (row.as_py() for row in batch.to_struct_array()):
            fs, fs_path = FileSystem.from_uri(split["path"])
            with fs.open_input_file(fs_path) as file:
                yield split, SplitReader(
                    file, split["size"], split["start"], split["stop"]
                )


@keeps_only_result
def _verified_splits(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Return the splits on each file's record chain, with their ``entry``, candidate ``offsets`` and ``successors``."""
    ddl = f"{_SPLIT_SCHEMA}, offsets array<long>, successors array<long>, exits array<long>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, reader in _open_splits(batches):
            offsets, successors = (
                np.array(list(reader.candidates()), np.int64).reshape(-1, 2).T.copy()
            )
            candidates = {
                "offsets": offsets,
                "successors": successors,
                "exits": jump_pointers(offsets, successors)[1],
            }
            yield pa.RecordBatch.from_pylist([split | candidates], schema)

    scanned = splits.repartition(
        get_shuffle_partitions(splits.sparkSession)
    ).mapInArrow(scan, ddl)
    scanned, metrics = materialise_with_metrics(scanned, last_start=F.max("start"))
    entries = _chain_entries(scanned, (metrics["last_start"] or 0) // split_bytes)
    start = col("offset") - col("offset") % split_bytes
    entries = entries.select("path", start.alias("start"), col("offset").alias("entry"))
    return scanned.drop("exits").join(entries, ["path", "start"])


def _chain_entries(scanned: DataFrame, max_hops: int) -> DataFrame:
    """Return the ``path`` and ``offset`` at which each file's record chain enters each split.

    A hop links a candidate to the offset where its chain exits the split. Each iteration doubles the length of all
    hops, and therefore the resolved part of the chain.
    """
    reached = scanned.where(col("start") == 0).select(
        "path", col("start").alias("offset")
    )
    hops = scanned.select(
        "path", "size", "stop", inline(arrays_zip("offsets", "exits"))
    )
    hops = hops.where(col("exits").between(col("stop"), col("size") - 1))
    hops = hops.select("path", "offsets", "exits").toDF("path", "offset", "target")
    candidate_entries = reached.union(hops.select("path", "target")).distinct()
    hops = hops.join(candidate_entries, ["path", "offset"], "left_semi")
    for _ in range(max_hops.bit_length()):
        hops = materialise(hops)
        reached = materialise(
            reached.union(
                hops.join(reached, ["path", "offset"]).select("path", "target")
            )
        )
        next_hops = hops.toDF("path", "target", "beyond")
        hops = hops.join(next_hops, ["path", "target"]).select(
            "path", "offset", col("beyond").alias("target")
        )
    return reached
