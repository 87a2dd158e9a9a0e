"""Remove long duplicate substrings from a corpus using a partitioned suffix array.

A window is the first ``min_bytes`` of a suffix. Each suffix is bucketed by its window's minimizer, a q-gram
selected by content, so equal windows always share a bucket. Adjacent suffixes usually share a minimizer and
are shuffled as one span: about one row per 150 suffixes, without text. Identical spans are known duplicates,
and a span alone in its bucket has none. Only the remaining buckets fetch their bytes, and tasks sort their
suffixes by bucket-pointer refinement. A bucket too large for one task is first split on a longer substring.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from flowloom.errors import InputError
from flowloom.llm.frames import (
    identified,
    shuffle_hash_join,
    salted_join,
    stored,
    aggregate_with_salts,
)
from flowloom.llm.hashing import concat_ranges
from flowloom.llm.suffix_buckets import find_minimizers, bucket_pointers
from flowloom.llm.tasks import map_groups, text_slices

# A span has ``n_windows`` consecutive windows from ``start``; ``lead`` is the minimizer's byte offset in the span.
_SPAN_SCHEMA = "doc_id bigint, start int, n_windows int, lead int, bucket bigint, fingerprint bigint"
_POSITION_COLUMNS = ["doc_id", "start"]
_RUN_COLUMNS = ["doc_id", "start", "n_windows"]
_SPANS_PER_BATCH = 64
_STRETCH_WINDOWS = 1 << 19


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, bucket_spans: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never cross
    documents and are matched against the original input. Returns one row per document with ``doc_id``,
    ``n_bytes``, ``removed`` (the maximal removed ranges, each with ``start`` and exclusive ``end``) and ``kept``,
    the remaining bytes. A range boundary may split a multi-byte character. No task sorts a bucket of more than
    ``bucket_spans`` spans. Whole spans in a bucket are compared by 64-bit hash; all other comparisons use the bytes.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. IDs are handled as in
    ``identified``, other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8 or bucket_spans < 2:
        raise InputError(
            "Repeats must have at least 8 bytes, and buckets room for two spans"
        )
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    contents = identified(documents).select(
        col("doc_id").cast("long"), content.alias("content")
    )
    runs = _repeated_windows(
        contents.filter(length("content") >= min_bytes), min_bytes, bucket_spans
    )
    removed_ranges = stored(_covered_runs(runs, min_bytes), "removed")

    def extract_preceding_text(byte_range: Column, index: Column) -> Column:
        previous_end = coalesce(get("removed", index - 1)["end"], lit(0))
        return substring(
            "content", previous_end + 1, byte_range["start"] - previous_end
        ).cast("string")

    ranges_with_sentinel = array_append(
        "removed", struct(length("content").alias("start"), lit(0).alias("end"))
    )
    joined = shuffle_hash_join(contents, removed_ranges, "doc_id", "left")
    return joined.withColumn("removed", coalesce("removed", array())).select(
        "doc_id",
        length("content").cast("long").alias("n_bytes"),
        "removed",
        array_join(transform(ranges_with_sentinel, extract_preceding_text), "")
        .cast("binary")
        .alias("kept"),
    )


def _repeated_windows(
    contents: DataFrame, min_bytes: int, bucket_spans: int
) -> DataFrame:
    """Find runs (``doc_id``, ``start``, ``n_windows``) of windows that occur more than once. Runs may overlap."""
    grams_per_window = min_bytes - min_bytes // 4 + 1
    spans = stored(_initial_spans(contents, min_bytes, grams_per_window), "spans")
    repeated_runs = []
    for leads_per_class in (grams_per_window, math.isqrt(grams_per_window), 1):
        if leads_per_class < grams_per_window:
            spans = _split_spans(spans, leads_per_class, min_bytes)
        duplicates, candidates = _classify_spans(spans)
        if leads_per_class == grams_per_window:
            candidates = _with_content(candidates, contents, min_bytes)
        # With one lead per class, the bucket key covers the whole window, so the bucket cannot be split further.
        is_oversized = (col("bucket_size") > bucket_spans) & lit(leads_per_class > 1)
        candidates = stored(candidates, "contested")
        repeated_runs += [
            duplicates,
            _refine_buckets(candidates.filter(~is_oversized), min_bytes),
        ]
        spans = candidates.filter(is_oversized)
        if spans.isEmpty():
            break
    return reduce(DataFrame.unionByName, repeated_runs)


def _initial_spans(
    contents: DataFrame, min_bytes: int, grams_per_window: int
) -> DataFrame:
    """Extract spans from all documents, splitting long ones into chunks that overlap by ``min_bytes - 1`` bytes."""

    def slice_chunk(start: Column) -> Column:
        content = substring("content", start + 1, _STRETCH_WINDOWS + min_bytes - 1)
        return struct(start.alias("start"), content.alias("content"))

    def extract_partition_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in text_slices(batch["content"]):
                yield _extract_spans(batch[row_slice], min_bytes, grams_per_window)

    starts = sequence(lit(0), length("content") - min_bytes, lit(_STRETCH_WINDOWS))
    return contents.select("doc_id", inline(transform(starts, slice_chunk))).mapInArrow(
        extract_partition_spans, _SPAN_SCHEMA
    )


def _extract_spans(
    chunks: pa.RecordBatch, min_bytes: int, grams_per_window: int
) -> pa.RecordBatch:
    """Concatenate chunks and group their windows into spans, splitting wherever the minimizer or chunk changes."""
    texts = chunks["content"].to_pylist()
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    gram_hashes, minimizer_positions = find_minimizers(
        data, min_bytes - grams_per_window + 1, grams_per_window
    )
    is_span_start = np.append(True, minimizer_positions[1:] != minimizer_positions[:-1])
    is_span_start[offsets] = True
    starts = np.flatnonzero(is_span_start)
    chunk_indices = np.searchsorted(offsets, starts, side="right") - 1
    # Exclude windows that cross into the next chunk, since they are artefacts of the concatenation.
    ends = np.minimum(
        np.append(starts[1:], len(minimizer_positions)),
        (offsets + sizes - min_bytes + 1)[chunk_indices],
    )
    starts, ends, chunk_indices = [
        values[starts < ends] for values in (starts, ends, chunk_indices)
    ]
    byte_ranges = zip(starts.tolist(), (ends + min_bytes - 1).tolist(), strict=True)
    fingerprints = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in byte_ranges],
        np.uint64,
    )
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "start": (
                starts + (chunks["start"].to_numpy() - offsets)[chunk_indices]
            ).astype(np.int32),
            "n_windows": (ends - starts).astype(np.int32),
            "lead": (minimizer_positions[starts] - starts).astype(np.int32),
            "bucket": gram_hashes[minimizer_positions[starts]].view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
        }
    )


def _classify_spans(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicate spans, and the distinct spans of buckets that still need a byte-level comparison."""
    dedup_keys = ["bucket", "fingerprint"]
    representative = F.min(
        struct(*[name for name in spans.columns if name not in dedup_keys])
    )
    distinct = aggregate_with_salts(
        spans,
        dedup_keys,
        _POSITION_COLUMNS,
        count("*").alias("copies"),
        representative.alias("first"),
    )
    distinct = stored(
        distinct.select(*dedup_keys, "copies", "salts", "first.*"), "distinct"
    )
    duplicate_groups = distinct.filter("copies > 1").select(*dedup_keys, "salts")
    duplicates = salted_join(
        spans.select(*dedup_keys, *_RUN_COLUMNS),
        duplicate_groups,
        dedup_keys,
        _POSITION_COLUMNS,
    )

    aggregates = [
        count("*").alias("bucket_size"),
        F.min("copies").alias("fewest_copies"),
    ]
    buckets = aggregate_with_salts(
        distinct, ["bucket"], ["fingerprint"], *aggregates
    ).filter("bucket_size > 1 AND fewest_copies = 1")
    candidates = salted_join(
        distinct.drop("salts"), buckets, ["bucket"], ["fingerprint"]
    )
    return duplicates.select(*_RUN_COLUMNS), candidates.drop(
        "fingerprint", "copies", "fewest_copies"
    )


def _with_content(spans: DataFrame, contents: DataFrame, min_bytes: int) -> DataFrame:
    """Attach each span's bytes, grouping spans by document so that each document is shuffled only once."""

    def attach_content(span: Column) -> Column:
        return span.withField(
            "content",
            substring("content", span["start"] + 1, span["n_windows"] + min_bytes - 1),
        )

    spans_by_doc = spans.groupBy("doc_id").agg(collect_list(struct("*")).alias("spans"))
    return shuffle_hash_join(contents, spans_by_doc, "doc_id").select(
        inline(transform("spans", attach_content))
    )


def _split_spans(spans: DataFrame, leads_per_class: int, min_bytes: int) -> DataFrame:
    """Split spans into classes of consecutive leads, and rebucket each by the substring all its windows share.

    Equal windows have the same lead (minimizer offset), so they stay in the same bucket while the key grows to
    nearly the whole window.
    """
    class_expr = f"explode(sequence((lead - n_windows + 1) DIV {leads_per_class}, lead DIV {leads_per_class})) AS class"
    subspans = spans.selectExpr("*", class_expr).selectExpr(
        "*",
        f"INT(class * {leads_per_class}) AS class_lead",
        f"least(lead, class_lead + {leads_per_class - 1}) AS first_lead",
        "first_lead - greatest(lead - n_windows + 1, class_lead) + 1 AS part_windows",
        f"substring(content, lead - first_lead + 1, part_windows + {min_bytes - 1}) AS part",
    )
    return subspans.selectExpr(
        "doc_id",
        "start + lead - first_lead AS start",
        "part_windows AS n_windows",
        "first_lead AS lead",
        f"xxhash64(class, substring(content, lead - class_lead + 1, {min_bytes - leads_per_class + 1})) AS bucket",
        "xxhash64(part) AS fingerprint",
        "part AS content",
    )


def _refine_buckets(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Sort suffixes in small batches of whole buckets, and return the runs of windows that share a refined bucket."""

    def find_repeated_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        window_counts = batch["n_windows"].to_numpy()
        sizes = window_counts + min_bytes - 1
        offsets = np.cumsum(sizes) - sizes
        window_starts = concat_ranges(offsets, window_counts)
        pointers = bucket_pointers(b"".join(batch["content"].to_pylist()), min_bytes)[
            window_starts
        ]
        repeated_starts = window_starts[np.bincount(pointers)[pointers] > 1]
        run_boundaries = np.flatnonzero(np.diff(repeated_starts, prepend=-2) > 1)
        row_indices = (
            np.searchsorted(offsets, repeated_starts[run_boundaries], side="right") - 1
        )
        starts = (
            batch["start"].to_numpy()[row_indices]
            + repeated_starts[run_boundaries]
            - offsets[row_indices]
        )
        lengths = np.diff(run_boundaries, append=len(repeated_starts))
        return (
            batch["doc_id"].to_numpy()[row_indices],
            starts.astype(np.int32),
            lengths.astype(np.int32),
        )

    batched_spans = spans.select(
        *_RUN_COLUMNS,
        "content",
        pmod("bucket", lit(spans.count() // _SPANS_PER_BATCH + 1)).alias("pack"),
    )
    sorted_spans = batched_spans.repartition("pack").sortWithinPartitions("pack")
    return map_groups(
        sorted_spans,
        ["pack"],
        find_repeated_runs,
        "doc_id bigint, start int, n_windows int",
    )


def _covered_runs(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's repeated windows into maximal byte ranges."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    max_preceding_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_ranges = runs.withColumn(
        "end", col("start") + col("n_windows") + min_bytes - 1
    ).withColumn("reached", max_preceding_end)
    numbered = byte_ranges.withColumn(
        "run", count_if(col("start") > col("reached")).over(window_spec)
    )
    merged = numbered.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
