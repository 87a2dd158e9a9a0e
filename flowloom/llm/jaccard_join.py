"""Self-join of documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated first. Chosen Path recursion then groups similar sets into buckets, where
all pairs are compared using 8-bit MinHash sketches. Each connected component of the candidate graph is verified
exactly, so a text is shuffled for its candidates once rather than once per pair and repetition. Pairs are only
materialised within a tile's comparison matrix.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, first, greatest, least, lit

from flowloom.errors import InputError
from flowloom.llm.chosen_path import (
    SIGNATURE_LENGTH,
    min_matching_tokens,
    build_leaf_buckets,
)
from flowloom.llm.components import (
    compare_in_tiles,
    connected_components,
    propagate_to_duplicates,
)
from flowloom.llm.frames import (
    identified,
    shuffle_hash_join,
    salted_join,
    stored,
    aggregate_with_salts,
    sanitize_text,
    with_struct_fields,
)
from flowloom.llm.hashing import RollingHash, TokenizedTexts, concat_ranges
from flowloom.llm.tasks import map_texts, text_slices

_BLOCK_SHINGLES = 1 << 19
_MATRIX_COLUMNS = 2048


def join_similar_texts(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.999,
    leaf_size: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its connected component),
    ``n_links`` (the number of directly linked documents) and ``kept`` (whether it has that smallest id). Pairs
    below the threshold are never linked. A pair exactly at the threshold is found with probability at least
    ``target_recall``, and recall increases with similarity.

    Words are lowercase alphanumeric tokens, and shingles are compared by 64-bit hash. A text shorter than
    ``shingle_words`` forms a single shingle. Texts without words match only identical texts, and null texts
    never match. Ids are deduplicated by ``identified``, other columns are ignored, and empty input gives empty
    output. Exact duplicates add no comparison cost. A cluster of distinct but similar texts takes quadratic
    time, but not quadratic memory.
    """
    if not (
        0 < threshold <= 1
        and 0 < target_recall < 1
        and shingle_words > 0
        and leaf_size > 1
    ):
        raise InputError(
            "Threshold and recall must lie between 0 and 1, and shingle and leaf sizes be positive"
        )
    documents = identified(documents).select(
        col("doc_id").cast("long").alias("id"), "text"
    )
    schema = (
        "fingerprint binary, n_shingles bigint, signature array<int>, sketch binary"
    )
    sketched = with_struct_fields(
        documents,
        map_texts(
            sanitize_text(),
            lambda texts: _compute_sketches(texts, shingle_words, seed),
            schema,
        ),
    )
    sketches = stored(
        sketched.withColumn("has_text", col("text").isNotNull()).drop("text"),
        "sketches",
    )

    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    ]
    dedup_aggs = [F.min("id").alias("id"), count("*").alias("copies")]
    distinct_sets = stored(
        aggregate_with_salts(
            sketches.filter("has_text"),
            ["fingerprint"],
            ["id"],
            *dedup_aggs,
            *sketch_aggs
        ),
        "sets",
    )

    leaves = build_leaf_buckets(
        distinct_sets, threshold, target_recall, leaf_size, seed
    ).join(distinct_sets.select("id", "sketch"), "id")
    min_matches = min_matching_tokens(threshold, target_recall)
    candidates = compare_in_tiles(
        leaves.withColumn("copies", lit(1)),
        "bucket",
        ceil(col("size") / leaf_size),
        lambda tile, left, right: _count_matching_tokens(tile, left, right)
        >= min_matches,
    )

    members = connected_components(candidates.select("id", "root"))
    members = members.join(distinct_sets.select("id", "copies", "n_shingles"), "id")
    n_blocks = ceil(
        greatest(count("*") / leaf_size, F.sum("n_shingles") / _BLOCK_SHINGLES)
    )
    block_counts = aggregate_with_salts(
        members, ["component"], ["id"], least(n_blocks, count("*")).alias("blocks")
    )
    members = salted_join(members, block_counts, ["component"], ["id"])
    links = compare_in_tiles(
        shuffle_hash_join(documents, members, "id").withColumn("text", sanitize_text()),
        "component",
        col("blocks"),
        lambda tile, left, right: _jaccard_similarities(
            tile["text"], left, right, shingle_words
        )
        >= threshold,
    )
    links = stored(links, "verified")
    labelled = propagate_to_duplicates(
        sketches, distinct_sets, links, connected_components(links.select("id", "root"))
    )
    return labelled.selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "id = component AS kept"
    )


def shingle_sets(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. Every text has at least one."""
    words = TokenizedTexts(texts)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_words + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = RollingHash(words.hashes()).between(
        starts, starts + np.repeat(np.minimum(n_words, shingle_words), counts)
    )
    offsets = np.append(0, np.cumsum(counts))
    for row in np.flatnonzero(n_words == 0):
        hashes[offsets[row]] = xxhash.xxh3_64_intdigest(texts[row].encode())
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [
        shingles[np.append(True, shingles[1:] != shingles[:-1])]
        for shingles in sorted_hashes
    ]


def _compute_sketches(
    texts: list[str], shingle_words: int, seed: int
) -> list[Sequence]:
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=SIGNATURE_LENGTH, dtype=np.uint32
    ) | np.uint32(1)
    minhashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        fingerprints,
        sizes,
        list(minhashes.view(np.int32)),
        [row.tobytes() for row in minhashes.astype(np.uint8)],
    ]


def _count_matching_tokens(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_LENGTH
    )
    right_sketches = sketches[right]
    left_chunks = (
        sketches[left[start : start + 16], None]
        for start in range(0, max(len(left), 1), 16)
    )
    return np.vstack(
        [
            (chunk == right_sketches).view(np.uint8).sum(axis=2, dtype=np.uint8)
            for chunk in left_chunks
        ]
    )


def _jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying binary incidence matrices of shared shingles."""
    sets = [
        hashes
        for chunk in text_slices(texts)
        for hashes in shingle_sets(texts[chunk].to_pylist(), shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    splits = np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS)) + 1
    for row_idx, col_idx in zip(
        np.split(rows, splits), np.split(columns % _MATRIX_COLUMNS, splits), strict=True
    ):
        incidence = np.zeros((len(sets), col_idx.max(initial=0) + 1), np.float32)
        incidence[row_idx, col_idx] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
