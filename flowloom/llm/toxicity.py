"""Toxicity scoring with a convolutional classifier, and per-language threshold calibration."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    floor,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from flowloom.llm.frames import (
    bounded_sample,
    stored,
    sanitize_text,
    with_struct_fields,
)
from flowloom.llm.language import MAX_LANGUAGES
from flowloom.llm.tasks import map_texts
from flowloom.llm.text_cnn import TextCnn, hash_words, train_network
from flowloom.sources.tables import collect_at_most, local_frame

DEFAULT_THRESHOLD = 0.5
CALIBRATION_SHARE = 10
_SCORE_BINS = 1000
_BYTES_PER_WORD = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the IDs of its training documents, whose scores would bias calibration."""

    network: TextCnn
    fitted_ids: tuple[int, ...]


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    examples_per_class: int = 8000,
    max_words: int = 8_000_000,
    steps: int = 1000,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the full text of documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    The training set is bounded: a seeded hash samples at most ``examples_per_class`` documents per class,
    texts are deduplicated, and examples are selected round-robin from both classes up to ``max_words``. One
    in ``CALIBRATION_SHARE`` labelled IDs is held out so that ``calibrate_thresholds`` always has unseen
    texts. Null labels are ignored, and conflicting labels for an ID resolve to the maximum. If either class
    is missing, the model predicts a constant score.
    """
    is_held_out = (
        pmod(xxhash64(col("doc_id").cast("string")), lit(CALIBRATION_SHARE)) == 0
    )
    eligible_df = stored(_known_labels(labels_df).filter(~is_held_out), "labels")
    clean_df, toxic_df = (
        bounded_sample(
            eligible_df.filter(f"toxic = {label}"), "doc_id", examples_per_class, seed
        )
        for label in (0, 1)
    )
    sample_df = documents_df.select("doc_id", "text").join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    word_hashes = map_texts(
        sanitize_text(),
        lambda texts: [[words.tobytes() for words in hash_words(texts)]],
        "words binary",
    )
    deduplicated_df = (
        with_struct_fields(sample_df, word_hashes)
        .groupBy(xxhash64(lit(seed), "words").alias("key"))
        .agg(
            first("words").alias("words"),
            F.max("toxic").alias("toxic"),
            collect_set("doc_id").alias("ids"),
        )
    )
    rows = sorted(
        _limit_to_word_budget(stored(deduplicated_df, "examples"), max_words).collect()
    )
    texts = [np.frombuffer(row.words, np.int32).reshape(-1, 2) for row in rows]
    network = train_network(
        texts, np.array([row.toxic for row in rows], int), steps, seed
    )
    return ToxicityModel(network, tuple(doc_id for row in rows for doc_id in row.ids))


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 to every row, based only on its full ``text``. Requires no shuffle.

    Null and empty texts score the same as fully out-of-vocabulary texts. Duplicate rows and null IDs are
    scored as usual, and an empty input produces an empty output.
    """
    network = model.network
    score = map_texts(
        sanitize_text(),
        lambda texts: [network.probabilities(hash_words(texts))],
        "score double",
    )
    return with_struct_fields(documents_df, score)


def calibrate_thresholds(
    scored_df: DataFrame,
    labels_df: DataFrame,
    fitted_ids: Sequence[int] = (),
    min_examples: int = 10,
) -> dict[str, float]:
    """Return the threshold that maximises F1 for each ``lang``, using score histograms of labelled documents.

    Class sizes include all labelled documents, while error rates exclude ``fitted_ids``. Ties resolve to the
    threshold closest to 0.5. Null languages and languages with fewer than ``min_examples`` held-out documents
    in either class are omitted.
    """
    fitted_df = local_frame(
        scored_df.sparkSession,
        [(doc_id, 1) for doc_id in set(fitted_ids)],
        "doc_id long, fitted int",
    )
    labelled_df = (
        scored_df.select("doc_id", "lang", "score")
        .dropna()
        .join(_known_labels(labels_df), "doc_id")
    )
    counts_df = (
        labelled_df.join(fitted_df, "doc_id", "left")
        .groupBy(
            "lang",
            coalesce("fitted", lit(0)),
            "toxic",
            floor(col("score") * _SCORE_BINS),
        )
        .count()
    )
    histograms = defaultdict(lambda: np.zeros((2, 2, _SCORE_BINS + 1)))
    for lang, *index, count in collect_at_most(
        counts_df, MAX_LANGUAGES * _SCORE_BINS, "languages times scores"
    ):
        histograms[lang][tuple(index)] = count
    return {
        lang: _best_threshold(
            held_out_counts, (held_out_counts + train_counts).sum(axis=1)
        )
        for lang, (held_out_counts, train_counts) in histograms.items()
        if held_out_counts.sum(axis=1).min() >= min_examples
    }


def flag_toxic(scored_df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and set ``flagged`` where the score is at or above it."""
    cases = [
        when(col("lang") == lang, threshold) for lang, threshold in thresholds.items()
    ]
    threshold = coalesce(*cases, lit(DEFAULT_THRESHOLD))
    return scored_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _best_threshold(histograms: np.ndarray, class_sizes: np.ndarray) -> float:
    tail_counts = histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
    false_positives, true_positives = (
        tail_counts / tail_counts[:, :1] * class_sizes[:, None]
    )
    f1 = 2 * true_positives / (true_positives + false_positives + class_sizes[1])
    candidates = np.flatnonzero(f1 == f1.max()) / _SCORE_BINS
    return float(candidates[np.abs(candidates - DEFAULT_THRESHOLD).argmin()])


def _limit_to_word_budget(examples_df: DataFrame, max_words: int) -> DataFrame:
    """Select examples round-robin from both classes, skipping any that would take the total over ``max_words``."""
    sizes = sorted(
        examples_df.select("key", "toxic", length("words") / _BYTES_PER_WORD).collect()
    )
    sizes_by_class = [
        [size for size in sizes if size.toxic == label] for label in (0, 1)
    ]
    selected_keys, remaining_words = [], max_words
    for _, (key, _, n_words) in sorted(
        entry for class_rows in sizes_by_class for entry in enumerate(class_rows)
    ):
        if n_words <= remaining_words:
            selected_keys.append((key,))
            remaining_words -= n_words
    return examples_df.join(
        local_frame(examples_df.sparkSession, selected_keys, "key long"),
        "key",
        "left_semi",
    )


def _known_labels(labels_df: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    return (
        labels_df.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
