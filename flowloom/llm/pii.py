"""Detect and redact PII with weak supervision, using only DataFrame operations.

Regex recognizers generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts
the vote patterns across the corpus. From those counts, expectation-maximisation estimates the reliability of
each vote, and its soft labels train a logistic span classifier, which is applied as a Column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exp,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from flowloom.llm.frames import identified, shuffle_hash_join, stored, sanitize_text
from flowloom.llm.pii_labelers import RECOGNIZERS, KINDS, is_valid, build_labelers
from flowloom.llm.weak_supervision import estimate_reliabilities, fit_logistic, logit

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SpanModel:
    """Reliabilities of each labeler's positive and negative votes, and the classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from ``vote_on_candidates`` is PII."""
        features = _features()
        log_odds = sum(
            when(features[name], weight).otherwise(0.0)
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-log_odds))


def find_pii_spans(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return one row per PII span in the full texts. If ``model`` is omitted, fit one on the documents.

    Returns ``doc_id``, ``kind``, ``start`` and ``end`` (code points, end exclusive), their byte offsets,
    ``base`` and ``probability``. Base spans are well-formed e-mail and IP addresses, card numbers and
    international phone numbers; they are always included and may overlap. The classifier adds other
    candidates that reach ``threshold``, unless they are contained in another span.

    Null texts, empty texts and empty input produce no spans. IDs are handled as in ``identified``, and other
    columns are ignored.
    """
    candidates = vote_on_candidates(documents)
    model = model or fit_span_model(candidates)
    accepted = candidates.withColumn("probability", model.probability())
    accepted = accepted.filter(col("base") | (col("probability") >= threshold))
    return (
        accepted.withColumn("covered", _max_preceding_end_byte())
        .filter("base OR end_byte > covered")
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "start_byte",
            "end_byte",
            "base",
            "probability",
        )
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, leaving everything else unchanged."""
    redaction = struct("end_byte", "start_byte", "covered", "kind")
    redactions = spans.withColumn("covered", _max_preceding_end_byte()).filter(
        "end_byte > covered"
    )
    redactions = redactions.groupBy("doc_id").agg(
        sort_array(collect_list(redaction)).alias("cuts")
    )
    joined = shuffle_hash_join(
        identified(documents).select("doc_id", struct("*").alias("row")),
        redactions,
        "doc_id",
        "left",
    )

    def redact_segment(span: Column) -> Column:
        previous_end = span["covered"].cast("int")
        start = span["start_byte"].cast("int")
        prefix = substring("content", previous_end + 1, start - previous_end)
        return concat(prefix.cast("string"), lit("["), upper(span["kind"]), lit("]"))

    suffix = substr(
        col("content"), (element_at("cuts", -1)["end_byte"] + 1).cast("int")
    ).cast("string")
    redacted_text = concat(array_join(transform("cuts", redact_segment), ""), suffix)
    redacted_row = col("row").withField(
        "text", coalesce(redacted_text, col("row.text"))
    )
    return joined.withColumn(
        "content", sanitize_text("row.text").cast("binary")
    ).select(inline(array(redacted_row)))


def vote_on_candidates(documents: DataFrame) -> DataFrame:
    """Return every candidate span with its offsets and labeler ``votes``. The materialised table contains no text."""
    hints = sorted({recognizer.hint for recognizer in RECOGNIZERS})
    texts = identified(documents).select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn(
        "hinted", array(*[col("text").rlike(hint) for hint in hints])
    )
    searches = [
        when(
            col("hinted")[hints.index(recognizer.hint)]
            & col("text").rlike(recognizer.pattern),
            struct(
                lit(recognizer.kind).alias("kind"),
                lit(recognizer.base).alias("by_rule"),
                regexp_extract_all("text", lit(recognizer.pattern), 0).alias("value"),
                split("text", recognizer.pattern).alias("gap"),
            ),
        )
        for recognizer in RECOGNIZERS
    ]
    results = texts.select(
        "doc_id", posexplode(array(*searches)).alias("finder", "search")
    )
    results = results.filter("search IS NOT NULL").select(
        "doc_id", "finder", "search.*"
    )
    results = results.withColumn("next_gap", F.slice("gap", 2, size("gap"))).select(
        "doc_id",
        "finder",
        "kind",
        "by_rule",
        posexplode(arrays_zip("value", "gap", "next_gap")).alias("no", "m"),
    )
    matches = results.filter("m.value IS NOT NULL").selectExpr(
        "* EXCEPT (m)",
        "m.value",
        f"right(m.gap, {_CONTEXT_CHARS}) AS before",
        "left(m.next_gap, 1) AS after",
        "length(m.gap) + length(m.value) AS chars_on",
        "octet_length(m.gap) + octet_length(m.value) AS bytes_on",
    )
    # A pattern's matches and the gaps between them cover the text, so cumulative lengths give the match offsets.
    cumulative_window = Window.partitionBy("doc_id", "finder").orderBy("no")
    end = F.sum("chars_on").over(cumulative_window)
    end_byte = F.sum("bytes_on").over(cumulative_window)
    candidates = matches.select(
        "doc_id",
        "kind",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        (end_byte - octet_length("value")).alias("start_byte"),
        end_byte.alias("end_byte"),
        (col("by_rule") & is_valid()).alias("base"),
        struct(*[vote.alias(name) for name, vote in build_labelers().items()]).alias(
            "votes"
        ),
    )
    return stored(candidates, "candidates")


def fit_span_model(candidates: DataFrame, prior: float = 0.25) -> SpanModel:
    """Estimate reliabilities from all candidates, and train the span classifier on the resulting soft labels.

    ``prior`` is the probability that a candidate is PII when every labeler abstains. The driver collects one
    row per feature combination, so the result is bounded regardless of corpus size.
    """
    features = _features()
    vote_indicators = _vote_indicators()
    flags = [coalesce(flag, lit(False)).alias(name) for name, flag in features.items()]
    patterns = sorted(candidates.groupBy(*flags, "base").count().collect())
    matrix = np.array(patterns, float).reshape(len(patterns), len(features) + 2)
    inputs = matrix[:, :-2]
    is_base = matrix[:, -2] > 0
    counts = matrix[:, -1]

    signs = np.array([1 if name.endswith("_for") else -1 for name in vote_indicators])
    reliabilities, soft_labels = estimate_reliabilities(
        inputs[:, : len(vote_indicators)] * signs, counts, is_base, prior
    )
    initial_weights = dict.fromkeys(features, 0.0) | dict(
        zip(vote_indicators, signs * logit(reliabilities), strict=True)
    )
    initial_weights["intercept"] = logit(prior)
    # Log-scale the counts so that the many plain numbers do not outweigh the rare patterns.
    weights = fit_logistic(
        inputs, soft_labels, np.log1p(counts), np.array(list(initial_weights.values()))
    )
    return SpanModel(
        dict(zip(vote_indicators, reliabilities.tolist(), strict=True)),
        dict(zip(features, weights.tolist(), strict=True)),
    )


def _vote_indicators() -> dict[str, Column]:
    """Build separate indicators for positive and negative votes, since their reliabilities can differ widely."""
    return {
        f"{name}_{polarity}": col(f"votes.{name}") == (polarity == "for")
        for name in build_labelers()
        for polarity in ("for", "against")
    }


def _features() -> dict[str, Column]:
    length = col("end") - col("start")
    kind_indicators = {f"is_{kind}": col("kind") == kind for kind in KINDS}
    return (
        _vote_indicators()
        | kind_indicators
        | {"short": length < 7, "long": length > 40, "intercept": lit(True)}
    )


def _max_preceding_end_byte() -> Column:
    """Return the maximum ``end_byte`` of the document's preceding spans, ordered by start and then longest first."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), desc("base"), "kind"
    )
    return coalesce(
        F.max("end_byte").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
