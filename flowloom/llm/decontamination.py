"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    when,
)

from flowloom.llm.frames import stored, sanitize_text
from flowloom.llm.positional_index import find_phrases, tokenize
from flowloom.operators.joins import join_lookup


def find_contamination(
    postings: DataFrame, benchmark: DataFrame, window_size: int = 10, slop: int = 2
) -> DataFrame:
    """Find where each indexed document overlaps the benchmark items (``item_id``, ``text``).

    Items are split into sliding windows of ``window_size`` words; a shorter item is a single window. Returns
    ``doc_id``, ``n_words``, ``hit_positions`` (sorted zero-based word positions covered by exact matches),
    ``item_ids`` (items with an exact match), ``near_item_ids`` (other items with a window whose words are all
    within ``slop`` of their expected positions) and ``contaminated`` (whether there is any exact match).

    Null and empty texts have no words, in both the corpus and the benchmark. Rows with the same ``item_id`` are
    one item; an item with a null id counts towards ``hit_positions`` but is not listed. An empty benchmark
    flags no documents, and other columns are ignored.
    """
    windows = stored(_build_windows(benchmark, window_size), "windows")
    matches = find_phrases(
        postings, windows.select("phrase_id", "terms").distinct(), slop
    )

    is_exact = col("distance") == 0
    matched_position = explode(
        sequence("start", col("start") + col("length") - 1)
    ).alias("position")
    hits = matches.filter(is_exact).select("doc_id", matched_position)
    hits = hits.groupBy("doc_id").agg(collect_set("position").alias("hit_positions"))

    phrase_items = windows.select("phrase_id", "item_id").join(
        matches.groupBy("phrase_id").count(), "phrase_id"
    )
    item_matches = join_lookup(
        matches, stored(phrase_items, "owners"), ["phrase_id"], "count"
    )
    exact_item_ids = collect_set(when(is_exact, col("item_id")))
    items_by_doc = item_matches.groupBy("doc_id").agg(
        exact_item_ids.alias("item_ids"),
        array_except(collect_set("item_id"), exact_item_ids).alias("near_item_ids"),
    )

    doc_lengths = postings.groupBy("doc_id").agg(count("position").alias("n_words"))
    array_columns = ["hit_positions", "item_ids", "near_item_ids"]
    return (
        doc_lengths.join(hits, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .withColumns(
            {name: sort_array(coalesce(name, array())) for name in array_columns}
        )
        .withColumn("contaminated", size("hit_positions") > 0)
    )


def _build_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows. Identical windows share a ``phrase_id``, so each is searched once."""
    items = benchmark.select(
        "item_id", tokenize(sanitize_text()).alias("words")
    ).filter(size("words") > 0)
    start_positions = sequence(
        lit(1), greatest(size("words") - window_size + 1, lit(1))
    )
    terms = explode(
        transform(
            start_positions, lambda start: F.slice("words", start, lit(window_size))
        )
    )
    phrases = items.select("item_id", terms.alias("terms")).distinct()
    return phrases.withColumn("phrase_id", unhex(md5(array_join("terms", " "))))
