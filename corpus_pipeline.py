"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the directory containing the ``documents`` and ``benchmark`` tables. Every stage except the last preserves its
input columns, and every stage accepts an empty table. From the second stage on, rows with a null ``doc_id``
are dropped and the rest are deduplicated by ``doc_id``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, struct

from flowloom.llm.decontamination import find_contamination
from flowloom.llm.frames import identified, shuffle_hash_join, materialize_with_cleanup
from flowloom.llm.jaccard_join import join_similar_texts
from flowloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from flowloom.llm.mixing import cyclic_weights, mix_sources
from flowloom.llm.pii import find_pii_spans, redact
from flowloom.llm.positional_index import build_index
from flowloom.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by detected language and fill null ``lang`` values with the prediction.

    Drops texts that are null, contain no letters or match no language in the corpus. If no document has a
    ``lang`` to train on, all texts containing a letter are returned unchanged.
    """
    model = fit_language_model(docs)
    scored_df = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    accepted_df = scored_df.filter(
        col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else col("text").rlike(r"\p{L}")
    )
    labelled_row = col("row").withField(
        "lang", coalesce("row.lang", nullif("lang_pred", lit(UNDETERMINED)))
    )
    return accepted_df.select(labelled_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Null texts are always kept."""
    return _drop_rejected(docs, lambda: join_similar_texts(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        docs,
        lambda: find_contamination(build_index(docs), benchmark, slop=0).filter(
            "contaminated"
        ),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Keeps all documents, including null texts."""
    redacted_df = redact(docs, find_pii_spans(docs))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mix sources with weights cycling through 5, 2 and 1.

    Returns one row per document chunk in a training block. Sorting by ``shard``, ``slot`` and ``block_offset``
    gives the token stream. Texts without words produce no chunks.
    """
    return mix_sources(docs, cyclic_weights(docs)).texts()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(apply_stage, spark, docs, sf_dir), name
        )
    return docs


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    rejected_ids = materialize_with_cleanup(
        docs.sparkSession, lambda: find_rejected().select("doc_id"), "rejected"
    )
    docs = identified(docs)
    return shuffle_hash_join(
        docs, rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
