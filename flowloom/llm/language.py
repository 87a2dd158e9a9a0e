"""Language identification using string kernels.

Each text is represented by its spectrum: the set of its character n-grams of length one to four. The
blended-spectrum presence kernel counts the n-grams two texts share, normalised by their set sizes. A one-vs-rest
kernel ridge regression is fitted per language, using a Nystrom approximation with a small set of landmark texts.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    create_map,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from flowloom.llm.frames import stored, sanitize_text, with_struct_fields
from flowloom.llm.hashing import code_points
from flowloom.llm.tasks import map_texts
from flowloom.sources.tables import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 500
LONGEST_NGRAM = 4
_NGRAM_HASH_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH_CHARS = 1 << 18
_KERNEL_ROWS = 128
_FITTING_TASKS = 32


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier: the language labels and an ``(n_ngrams, n_languages)`` weight matrix.

    ``weights`` is the product of the landmark spectra and their ridge coefficients. Multiplying a batch of spectra
    by it is equivalent to evaluating the kernel against every landmark and applying the coefficients, but much cheaper.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = 1500,
    landmarks: int = 256,
    ridge: float = 1e-3,
    seed: int = 42,
) -> LanguageModel:
    """Train on documents that have a non-null ``lang`` and at least one letter in ``text``.

    To bound training cost, about ``examples_per_language`` distinct texts per language are sampled by seeded hash.
    A short excerpt of each is added so that the model also handles short texts. The ``landmarks`` are split evenly
    across languages. Kernels are computed on the executors; only landmark-sized sums are collected to the driver.
    """
    labelled = documents.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(collect_at_most(distinct_counts, MAX_LANGUAGES, "languages"))
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((1 << _NGRAM_HASH_BITS, 0), np.float32))

    n_texts = create_map(*[lit(value) for entry in counts.items() for value in entry])[
        col("lang")
    ]
    sample = labelled.filter(
        pmod(xxhash64(lit(seed), "text"), n_texts) < examples_per_language
    ).distinct()
    spectra = map_texts(
        col("text"), _pack_text_and_excerpt_ngrams, "whole binary, excerpt binary"
    )
    examples = stored(
        with_struct_fields(sample, spectra).select(
            "lang", explode(array("whole", "excerpt")).alias("ngrams")
        ),
        "spectra",
    )

    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64(lit(seed), "ngrams"))
    )
    landmark_rows = examples.withColumn("place", rank).filter(
        col("place") <= math.ceil(landmarks / len(languages))
    )
    packed_landmarks = sorted({row.ngrams for row in landmark_rows.collect()})
    sums = _kernel_sums(examples, packed_landmarks, languages)

    basis = _unpack_spectra(packed_landmarks)
    gram, targets = np.hsplit(sums, [len(basis)])
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, using only each row's full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Text in an unseen script scores near 0. Ties resolve to the language that sorts first. Duplicate rows and
    null ids get no special handling, and empty input gives empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    weights = model.weights

    def classify_batch(texts: list[str]) -> tuple[list[str], np.ndarray]:
        presence = ngram_presence(texts)
        undetermined_scores = np.where(presence.any(axis=1), -np.inf, np.inf)
        scores = _l2_normalize_rows(presence) @ weights
        best_idx = np.column_stack([scores, undetermined_scores]).argmax(axis=1)
        return labels[best_idx].tolist(), scores.max(axis=1, initial=0).clip(
            0, 1
        ).astype(np.float64)

    return with_struct_fields(
        documents,
        map_texts(sanitize_text(), classify_batch, "lang_pred string, score double"),
    )


def ngram_presence(texts: Sequence[str]) -> np.ndarray:
    """Return a hashed n-gram presence vector per text, ignoring case and collapsing non-letters to single spaces."""
    presence = np.zeros((len(texts), 1 << _NGRAM_HASH_BITS), bool)
    for row, text in zip(presence, texts, strict=True):
        for chunk in (
            _iter_normalized_chunks(text) if any(map(str.isalpha, text)) else ()
        ):
            hashes = np.zeros(len(chunk) + 1, np.uint32)
            for offset in range(LONGEST_NGRAM):
                hashes = (
                    (hashes ^ (hashes >> 15))[:-1] + chunk[offset:]
                ) * _HASH_MULTIPLIER
                row[hashes >> (32 - _NGRAM_HASH_BITS)] = True
    return presence


def _iter_normalized_chunks(text: str) -> Iterator[np.ndarray]:
    """Yield the text as lowercase letters and single spaces, in chunks that overlap so that no n-gram is lost."""
    padded = f" {text.lower()} "
    chunk = code_points("")
    for start in range(0, len(padded), _STRETCH_CHARS):
        characters = np.append(
            chunk[-LONGEST_NGRAM:], code_points(padded[start : start + _STRETCH_CHARS])
        )
        is_letter = np.char.isalpha(characters.view("U1"))
        chunk = np.where(is_letter, characters, np.uint32(ord(" ")))[
            is_letter | np.append(True, is_letter[:-1])
        ]
        yield chunk


def _pack_text_and_excerpt_ngrams(texts: list[str]) -> list[list[bytes]]:
    excerpts = []
    for text in texts:
        words, rng = text.split(), Random(text)
        start = rng.randrange(len(words))
        excerpts.append(" ".join(words[start : start + 2 ** rng.randrange(1, 6)]))
    return [
        [row.tobytes() for row in np.packbits(ngram_presence(batch), axis=1)]
        for batch in (texts, excerpts)
    ]


def _kernel_sums(
    examples: DataFrame, packed_landmarks: list[bytes], languages: tuple[str, ...]
) -> np.ndarray:
    """Compute ``K.T @ [K Y]``, where ``K`` is the example-by-landmark kernel matrix and ``Y`` the one-hot labels."""
    shape = (len(packed_landmarks), len(packed_landmarks) + len(languages))

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _unpack_spectra(packed_landmarks)
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _KERNEL_ROWS):
                chunk = batch.slice(start, _KERNEL_ROWS).to_pydict()
                kernels = (_unpack_spectra(chunk["ngrams"]) @ basis.T).astype(
                    np.float64
                )
                total += kernels.T @ np.hstack(
                    [kernels, np.array(chunk["lang"])[:, None] == np.array(languages)]
                )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.coalesce(_FITTING_TASKS)
        .mapInArrow(compute_partial_sums, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _unpack_spectra(spectra: Sequence[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(spectra), np.uint8).reshape(len(spectra), -1)
    return _l2_normalize_rows(np.unpackbits(packed, axis=1))


def _l2_normalize_rows(presence: np.ndarray) -> np.ndarray:
    ngram_counts = np.array(
        [max(np.count_nonzero(row), 1) for row in presence], np.float32
    )
    return presence * (ngram_counts**-0.5)[:, None]
