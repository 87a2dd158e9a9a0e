"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowloom.sources.tables import local_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th ing er on at sh ly wh ea ou nd st".split(),
    "de": "sch ung keit ein ü ach ver tz pf ß ge au".split(),
    "el": "κα το μη λο γος φι αν ος ρα πο".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of a synthetic language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced."""
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_corpus(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return local_frame(spark, texts.items(), "doc_id long, text string")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
