"""A Parquet-backed positional inverted index with phrase and proximity search, using only DataFrame operations."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    when,
)

from flowloom.llm.frames import identified, stored, sanitize_text
from flowloom.operators.joins import (
    join_lookup,
    prefilter_by_key_hash,
    estimate_table_bytes,
)
from flowloom.sources.workspace import scratch_folder

WORD = r"[a-zA-Z0-9\x80-\x{10FFFF}]++"
_ZONE_WORDS = 64
_CANDIDATE_COLUMNS = ["phrase_id", "doc_id", "start", "length"]

# Term cardinality is too high for Parquet dictionary encoding to pay off; plain encoding is faster to write and read.
_POSTINGS_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def tokenize(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    return transform(_extract_words(text), _ascii_lower)


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write a posting ``(doc_id, position, term)`` for every word of every document, and return the written table.

    The index is written to the new directory ``path`` for reuse by later searches, or to scratch by default.
    It keeps the documents' partitioning, so building it shuffles no text. A document without words has one
    posting with a null position and term.
    """
    spark = documents.sparkSession
    path = path or scratch_folder(spark, "postings")
    words = identified(documents).select(
        "doc_id",
        posexplode_outer(_extract_words(sanitize_text())).alias("position", "term"),
    )
    postings = words.withColumn("term", _ascii_lower(col("term")))
    postings.write.options(**_POSTINGS_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases``, a table with unique ``phrase_id`` and non-empty ``terms``.

    Each posting of a phrase's rarest term gives a candidate start, which matches if every other term is within
    ``slop`` words of its expected position. Returns ``phrase_id``, ``doc_id``, ``start``, ``length`` and
    ``distance``: the maximum distance of any term from its expected position, or 0 for an exact match.

    Candidates are first intersected with the posting list of the second rarest term, which prunes most of them.
    The long posting lists of common terms are then read only for the remaining documents.
    """
    ranked_terms = _rank_terms_by_frequency(postings, phrases)
    rank = col("rank")
    anchors = join_lookup(
        postings, ranked_terms.filter(rank == 1), ["term"], "frequency"
    )
    candidates = anchors.selectExpr(
        "phrase_id", "doc_id", "position - offset AS start", "length", "0 AS distance"
    )
    candidates = stored(candidates, "starts")

    second_terms = ranked_terms.filter(rank == 2)
    other_terms = ranked_terms.filter(rank > 2)
    pair_matches = _intersect_postings(
        candidates,
        second_terms,
        _prefilter_postings(postings, second_terms, "term"),
        lit(1),
        slop,
    )
    pair_matches = stored(pair_matches, "starts")
    other_postings = _prefilter_postings(
        _prefilter_postings(postings, pair_matches, "doc_id"), other_terms, "term"
    )
    long_matches = _intersect_postings(
        pair_matches, other_terms, other_postings, col("length") - 2, slop
    )
    short_matches = candidates.filter("length = 1").unionByName(
        pair_matches.filter("length = 2")
    )
    return stored(long_matches.unionByName(short_matches), "matches")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A to Z. ``lower`` is several times faster than ``translate``, but also changes non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(translated)


def _rank_terms_by_frequency(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms by corpus frequency, rarest first. Drop phrases with a term missing from the corpus."""
    phrase_terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    frequencies = (
        _prefilter_postings(postings, phrase_terms, "term")
        .groupBy("term")
        .agg(count("*").alias("frequency"))
    )
    window = Window.partitionBy("phrase_id")
    ranked = join_lookup(
        phrase_terms, stored(frequencies, "frequencies"), ["term"], "frequency"
    ).withColumns(
        {
            "rank": row_number().over(window.orderBy("frequency", "offset")),
            "present": count("*").over(window),
        }
    )
    return stored(ranked.filter("present = length").drop("present"), "slots")


def _prefilter_postings(postings: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter postings at scan time by the ``key`` values in ``lookup``, if there are few enough to broadcast."""
    keys = lookup.select(key).distinct()
    return prefilter_by_key_hash(
        postings, keys, [key], keys.agg(estimate_table_bytes(keys)).first()[0]
    )


def _intersect_postings(
    candidates: DataFrame,
    phrase_terms: DataFrame,
    postings: DataFrame,
    n_required: Column,
    slop: int,
) -> DataFrame:
    """Keep candidates for which all ``n_required`` terms have a posting within ``slop`` of ``start + offset``.

    The join key is document, term and position zone, so no key has more than ``_ZONE_WORDS`` postings.
    """
    expected_terms = join_lookup(
        candidates, phrase_terms.drop("length", "rank"), ["phrase_id"], "frequency"
    )
    expected_position = col("start") + col("offset")
    zones = sequence(
        floor((expected_position - slop) / _ZONE_WORDS),
        floor((expected_position + slop) / _ZONE_WORDS),
    )
    zoned_postings = postings.withColumn("zone", floor(col("position") / _ZONE_WORDS))
    term_distance = F.abs(col("position") - expected_position)
    term_matches = (
        expected_terms.withColumn("zone", explode(zones))
        .join(zoned_postings, ["doc_id", "term", "zone"])
        .filter(term_distance <= slop)
        .groupBy(*_CANDIDATE_COLUMNS, "offset")
        .agg(F.min(greatest(term_distance, "distance")).alias("distance"))
    )
    match_counts = term_matches.groupBy(*_CANDIDATE_COLUMNS).agg(
        F.max("distance").alias("distance"), count("*").alias("found")
    )
    return match_counts.filter(col("found") == n_required).drop("found")
