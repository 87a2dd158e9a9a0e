"""Shared fixtures for the corpus operator tests. All texts are synthetic."""

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, generate_text


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Return the expected text for each id in ``odd_documents`` after deduplication by id."""
    return {
        -(2**63): None,
        1: "",
        2: " \t\n",
        3: "12345 !!! ...",
        4: "One",
        5: generate_text(5, 200),
        6: generate_text(5, 200),
        7: "a first version of row seven",
        8: "İstanbul ß 😀 日本語\x00 é" * 40,
        9: generate_text(9, 120_000),
        10: "x" * 50_000,
        11: None,
        2**63 - 1: "",
    }


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Build documents with null, empty and very long texts, and null and duplicate ids.

    Extra columns deliberately collide with column names used by the operators.
    """
    texts = [
        *odd_texts.items(),
        (5, odd_texts[5]),
        (7, "the other version"),
        (7, None),
        (None, "no id"),
    ]
    rows = [
        (doc_id, text, "en" if text else None, "web" if doc_id != 9 else None, None)
        for doc_id, text in texts
    ]
    colliding_columns = "id row score count start kind key size position term dice matches lang_pred words cuts salt a.b".split()
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(3)
    return documents_df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in colliding_columns]
    ).checkpoint()


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id = 0").checkpoint()
