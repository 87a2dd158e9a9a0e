"""Tests for exact substring deduplication."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.repeats import remove_repeats
from flowloom.llm.suffix_buckets import find_minimizers, bucket_pointers
from tests.llm import brute_force
from tests.llm.support import (
    read_column_by_id,
    make_corpus,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows


def assert_repeats_removed(documents, texts, min_bytes=400, **settings):
    rows = remove_repeats(documents, min_bytes, **settings).collect()
    assert len(rows) == len(texts)
    actual = {
        row.doc_id: ([tuple(span) for span in row.removed], row.kept) for row in rows
    }
    assert actual == brute_force.remove_repeated_substrings(texts, min_bytes)


def test_repeated_substrings_query_matches_brute_force(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained),
            len(removed),
            brute_force.sha256(retained),
        )
        for doc_id, (removed, retained) in brute_force.remove_repeated_substrings(
            texts, 400
        ).items()
    ]
    assert_rows(queries.repeated_substrings(spark, small_dir), expected)


@pytest.mark.parametrize("stretch_windows", [37, 10_000])
def test_handles_repeat_boundary_conditions(spark, monkeypatch, stretch_windows):
    monkeypatch.setattr("flowloom.llm.repeats._STRETCH_WINDOWS", stretch_windows)
    min_length_text = generate_text(1, 99)[:400]
    short_text = generate_text(2, 99)[:399]
    split_text = generate_text(3, 99)[:500]
    texts = [
        f"é{min_length_text}A",
        f"ũ{min_length_text}B",
        f"1{short_text}2",
        f"3{short_text}4",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        "abc" * 200,
        generate_text(4, 80) + "|" + generate_text(4, 80),
        min_length_text + generate_text(4, 80),
    ]
    assert_repeats_removed(
        make_corpus(spark, dict(enumerate(texts))), dict(enumerate(texts))
    )


@pytest.mark.parametrize("min_bytes", [9, 400])
def test_removes_repeats_when_buckets_split_into_single_windows(spark, min_bytes):
    rng, passage = Random(0), generate_text(0, 90)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = {
        doc_id: generate_noise()
        + passage[doc_id % 5 : 390 + doc_id % 20]
        + generate_noise()
        for doc_id in range(80)
    }
    texts |= {
        doc_id: make_near_duplicate(passage, doc_id, 1) for doc_id in range(80, 100)
    }
    assert_repeats_removed(make_corpus(spark, texts), texts, min_bytes, bucket_spans=3)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, odd_texts):
    assert_repeats_removed(odd_documents, odd_texts)
    assert_repeats_removed(no_documents, {})


@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\x00" * 5, b"\xff", b"a" * 9]), min_size=1
    ),
    st.integers(8, 30),
)
def test_bucket_pointers_order_suffixes_by_prefix(parts, depth):
    data = b"".join(parts)
    prefix_pointers = {
        (data[i : i + depth], pointer)
        for i, pointer in enumerate(bucket_pointers(data, depth)[: 1 - depth])
    }
    pointers = [pointer for _, pointer in sorted(prefix_pointers)]
    assert pointers == sorted(set(pointers)) and len(dict(prefix_pointers)) == len(
        prefix_pointers
    )


@given(st.binary(min_size=12), st.integers(1, 9))
def test_minimizer_is_leftmost_lowest_ranked_ngram_in_each_window(data, window_size):
    ngrams, minimizers = find_minimizers(data, 3, window_size)
    ranks = (ngrams >> 32).tolist()
    starts = range(len(ranks) - window_size + 1)
    assert minimizers.tolist() == [
        min(range(start, start + window_size), key=ranks.__getitem__)
        for start in starts
    ]
