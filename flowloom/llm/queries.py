"""Run each corpus operator with default settings on a directory of Parquet tables, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from flowloom.llm.decontamination import find_contamination
from flowloom.llm.extraction import extract_main_text, fit_extractor
from flowloom.llm.frames import stored
from flowloom.llm.jaccard_join import join_similar_texts
from flowloom.llm.language import fit_language_model, identify_languages
from flowloom.llm.licenses import scan_licenses
from flowloom.llm.mixing import cyclic_weights, mix_sources
from flowloom.llm.neighbour_descent import link_similar_vectors
from flowloom.llm.pii import find_pii_spans
from flowloom.llm.pii_labelers import RECOGNIZERS, KINDS
from flowloom.llm.positional_index import build_index
from flowloom.llm.repeats import remove_repeats
from flowloom.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from flowloom.sources.tables import read_table


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and report its length."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all matching passages."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "matches"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matched item IDs."""
    postings = build_index(read_table(spark, data_dir, "documents"))
    return find_contamination(
        postings, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(hit_positions)) AS n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
        "BIGINT(size(near_item_ids)) AS n_near_items",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based (``base``) spans."""
    documents = read_table(spark, data_dir, "documents")
    label = concat_ws(":", "kind", "start", "end").alias("label")
    span = struct("start", array_position(lit(list(KINDS)), col("kind")), "end", label)

    def concat_labels(span_column: Column) -> Column:
        return array_join(sort_array(collect_list(span_column))["label"], ",")

    count_conditions = {
        f"n_{recognizer.kind}": col("base") & (col("kind") == recognizer.kind)
        for recognizer in RECOGNIZERS
        if recognizer.base
    }
    spans = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(find_pii_spans(documents), "doc_id", "left")
    )
    return spans.groupBy("doc_id").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        sha2(concat_labels(when(col("base"), span)), 256).alias("base_sha256"),
        concat_labels(when(col("kind").isNotNull(), span)).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near duplicates and connected component, with the audited recall (null if unmeasured)."""
    links = link_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return links.vectors.withColumn("audited_recall", lit(links.recall).cast("double"))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, cyclic_weights(documents)).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and classify it at 0.5 and at per-language thresholds, with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(documents, labels)
    scored = stored(
        score_toxicity(documents, model).select("doc_id", "lang", "score"), "scores"
    )
    predicted = (col("score") >= 0.5).cast("int")
    return flag_toxic(
        scored, calibrate_thresholds(scored, labels, model.fitted_ids)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, with a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return join_similar_texts(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
