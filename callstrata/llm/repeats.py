"""Exact substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A global suffix array would require shuffling many times the corpus size. However, two suffixes only need comparing
if their first ``min_bytes`` bytes (their window) can be equal. Suffixes are therefore partitioned into buckets by a
key derived from their window, and each task sorts complete buckets:

1. Adjacent windows usually share a key, so they are shuffled as runs. Runs whose key occurs nowhere else are pruned.
2. The remaining runs are joined with their bytes and deduplicated, keeping only the first occurrence.
3. Buckets that are still oversized are repartitioned by a finer key, and ultimately by the whole window.
4. Tasks sort the suffixes and emit the unmatched windows. All other windows from step 2 are repeats.

Hashes are used only for partitioning; matches are found by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from callstrata.llm.batches import (
    concat_ranges,
    list_array,
    run_starts,
    slices_by_size,
    rebatch_by_group,
)
from callstrata.llm.corpus import deduplicate_by_key
from callstrata.llm.suffixes import (
    flatten_bytes,
    find_minimiser_runs,
    longest_previous_factors,
    build_suffix_and_lcp_arrays,
)
from callstrata.operators.joins import semi_join_null_safe, anti_join_null_safe
from callstrata.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_with_count,
)

MAX_BUCKET_RUNS = 1_024
SUFFIXES_PER_SORT = 16_384
HASH_CHUNK_SIZE = 2**16

_SPANS_SCHEMA = "array<struct<start int, stop int>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``stop``) and the ``kept`` bytes per document.

    Texts are compared as UTF-8 bytes, with null treated as empty. A byte is removed if it lies in a substring of
    ``min_bytes`` that also starts earlier, in the same document or one with a smaller id. If ``keep_first`` is false,
    the first occurrence is removed too. Matches may overlap but never cross documents, and are all evaluated against
    the original input. Spans are maximal, sorted, and use zero-based byte offsets. Null and duplicate ids are handled
    by ``deduplicate_by_key``. Other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    annotated = _with_spans(docs, _repeated_spans(docs, min_bytes, keep_first)).select(
        "doc_id",
        coalesce("text", lit("")).cast("binary").alias("bytes"),
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
    )
    kept_bytes = _remove_spans(col("bytes"), col("spans")).cast("binary")
    return annotated.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving all other columns unchanged.

    Characters only partly covered by a span are preserved, so the text remains valid UTF-8. A null text stays null.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    packed = docs.select("doc_id", struct("*").alias("row"))
    annotated = _with_spans(packed, _repeated_spans(docs, min_bytes, keep_first))
    annotated = annotated.withColumn("bytes", col("row.text").cast("binary"))
    annotated = annotated.withColumn(
        "spans",
        transform("spans", lambda span: _trim_to_char_boundaries(col("bytes"), span)),
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(
        _remove_spans(col("bytes"), col("spans"))
    )
    return annotated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join ``spans`` onto ``docs``.

    Spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left")


@keeps_only_result
def _repeated_spans(docs: DataFrame, window_size: int, keep_first: bool) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with at least one repeated span."""
    if window_size < 1:
        raise ValueError("min_bytes must be positive")
    docs = docs.select(
        col("doc_id").cast("long"), col("text").cast("binary").alias("bytes")
    )
    coarse_gram_size, *finer_gram_sizes = sorted(
        {(window_size + 1) // 2, window_size - window_size // 8, window_size}
    )
    candidates = _runs_with_shared_keys(docs, window_size, coarse_gram_size)

    candidate_runs = docs.join(candidates, "doc_id").select(
        "doc_id", "bytes", inline("runs"), lit(False).alias("copied")
    )
    pending = _deduplicate_runs(candidate_runs, col("start"), window_size)
    buckets = []
    for gram_size in finer_gram_sizes:
        bucket_sizes = pending.groupBy("key").count()
        skewed_keys, num_skewed_keys = materialise_with_count(
            bucket_sizes.filter(col("count") > MAX_BUCKET_RUNS)
        )
        if not num_skewed_keys:
            break
        buckets.append(anti_join_null_safe(pending, skewed_keys, ["key"]))
        skewed_runs = semi_join_null_safe(pending, skewed_keys, ["key"]).select(
            "doc_id", "bytes", "copied", col("start").alias("base")
        )
        pending = _deduplicate_runs(
            _with_runs(skewed_runs, window_size, gram_size),
            col("base") + col("start"),
            window_size,
        )

    novel_ranges = _novel_windows(
        reduce(DataFrame.unionByName, buckets, pending), window_size, keep_first
    )
    novel_by_doc = novel_ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("novel")
    )
    return _covered_spans(candidates.join(novel_by_doc, "doc_id", "left"), window_size)


def _with_runs(df: DataFrame, window_size: int, gram_size: int) -> DataFrame:
    """Explode ``bytes`` into one row per minimiser run, adding ``key``, ``start``, ``windows`` and ``periodic``."""

    @arrow_udf("array<struct<key long, start int, windows int, periodic boolean>>")
    def extract_runs(texts: pa.Array) -> pa.Array:
        run_lists = []
        for chunk in slices_by_size(texts, HASH_CHUNK_SIZE):
            runs = find_minimiser_runs(texts[chunk], window_size, gram_size)
            fields = [
                runs.key,
                runs.start.astype(np.int32),
                runs.windows.astype(np.int32),
                runs.periodic,
            ]
            records = pa.StructArray.from_arrays(
                fields, ["key", "start", "windows", "periodic"]
            )
            run_lists.append(
                list_array(
                    records, np.bincount(runs.text, minlength=chunk.stop - chunk.start)
                )
            )
        return pa.concat_arrays(run_lists)

    return df.select("*", inline(extract_runs("bytes")))


@keeps_only_result
def _runs_with_shared_keys(
    docs: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Collect each document's candidate ``runs``, whose windows may have a duplicate."""
    runs = materialise(_with_runs(docs, window_size, gram_size).drop("bytes"))
    key_counts = runs.groupBy("key").agg(
        F.sum(1 + col("periodic").cast("int")).alias("uses")
    )
    candidate_runs = semi_join_null_safe(
        runs, key_counts.filter(col("uses") > 1), ["key"]
    )
    return candidate_runs.groupBy("doc_id").agg(
        collect_list(struct("key", "start", "windows")).alias("runs")
    )


def _deduplicate_runs(
    runs: DataFrame, start_in_document: Column, window_size: int
) -> DataFrame:
    """Slice out each run's ``bytes`` and keep the first of identical runs, setting ``copied`` if it has duplicates."""
    run_bytes = substring("bytes", col("start") + 1, col("windows") + (window_size - 1))
    position = struct("doc_id", start_in_document.alias("start"))
    grouped_runs = runs.select(
        "key", run_bytes.alias("bytes"), position.alias("place"), "copied"
    ).groupBy("key", "bytes")
    distinct_runs = grouped_runs.agg(
        F.min("place").alias("place"),
        ((count("*") > 1) | F.max("copied")).alias("copied"),
    )
    return materialise(distinct_runs.select("key", "bytes", "place.*", "copied"))


def _novel_windows(runs: DataFrame, window_size: int, keep_first: bool) -> DataFrame:
    """Return the ranges (``doc_id``, ``start``, ``windows``) of windows in ``runs`` that are not repeats."""

    def find_novel_ranges(buckets: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(buckets["bytes"])
        counts = np.diff(offsets) - window_size + 1
        suffix_array, lcp = build_suffix_and_lcp_arrays(
            data, concat_ranges(offsets[:-1], counts), window_size
        )
        is_novel = longest_previous_factors(suffix_array, lcp) < window_size
        run_ids = np.repeat(np.arange(len(counts)), counts)
        if not keep_first:
            # Reversing the positions makes the LPF array find later matches instead of earlier ones.
            is_novel &= (
                longest_previous_factors(len(is_novel) - 1 - suffix_array, lcp)[::-1]
                < window_size
            )
            is_novel &= ~buckets["copied"].to_numpy(zero_copy_only=False)[run_ids]
        range_starts = run_starts(2 * run_ids + is_novel)
        ranges = {
            "doc_id": buckets["doc_id"].take(run_ids[range_starts]),
            "start": concat_ranges(buckets["start"].to_numpy(), counts)[
                range_starts
            ].astype(np.int32),
            "windows": np.diff(range_starts, append=len(is_novel)).astype(np.int32),
        }
        return pa.record_batch(ranges).filter(is_novel[range_starts])

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "key"):
            bucket_starts = run_starts(batch["key"].to_numpy())
            suffix_offsets = flatten_bytes(batch["bytes"])[1][
                bucket_starts
            ] - bucket_starts * (window_size - 1)
            chunk_starts = bucket_starts[
                run_starts(suffix_offsets // SUFFIXES_PER_SORT)
            ].tolist()
            yield from (
                find_novel_ranges(batch[start:stop])
                for start, stop in pairwise([*chunk_starts, batch.num_rows])
            )

    sorted_runs = runs.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return sorted_runs.mapInArrow(
        process_buckets, "doc_id long, start int, windows int"
    )


def _covered_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the merged byte ``spans`` covered by windows that are in a document's ``runs`` but not in ``novel``."""

    def get_endpoints(range_lists: pa.ListArray) -> list[np.ndarray]:
        ranges = range_lists.flatten()
        rows = np.repeat(
            np.arange(len(range_lists)),
            range_lists.value_lengths().fill_null(0).to_numpy(),
        )
        starts = (rows << 32) + ranges.field("start").to_numpy()
        return [starts, starts + ranges.field("windows").to_numpy()]

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Novel ranges lie within runs, so their combined sorted endpoints alternate between repeat starts and stops.
            starts, stops = (
                np.sort(
                    np.concatenate(
                        get_endpoints(batch["runs"]) + get_endpoints(batch["novel"])
                    )
                )
                .reshape(-1, 2)
                .T
            )
            starts, stops = (
                starts[starts < stops],
                stops[starts < stops] + window_size - 1,
            )
            gaps = np.flatnonzero(starts[1:] > stops[:-1])
            starts = np.append(starts[:1], starts[gaps + 1])
            stops = np.append(stops[gaps], stops[-1:])
            rows, counts = np.unique(starts >> 32, return_counts=True)
            spans = pa.StructArray.from_arrays(
                [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "spans": list_array(spans, counts),
                }
            )

    return docs.mapInArrow(compute_spans, f"doc_id long, spans {_SPANS_SCHEMA}")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` as a string. Binary/string casts neither alter nor validate the bytes."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(data)))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
    return concat_ws("", segments)


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink a span so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = []
        for position in (offset + direction * distance for distance in range(4)):
            is_continuation_byte = data.substr(position + 1, lit(1)).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            candidates.append(when(~is_continuation_byte, position))
        return coalesce(*candidates)

    start = find_boundary(span["start"], 1)
    return struct(
        start.alias("start"),
        greatest(start, find_boundary(span["stop"], -1)).alias("stop"),
    )
