"""Tests for word hashing."""

import re
from itertools import accumulate
from unittest.mock import patch

from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import hashing


@given(st.lists(st.text("aAbİé1 _.\x00😀"), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    tokenized = hashing.TokenizedTexts(texts)
    assert tokenized.bounds.tolist() == list(accumulate(map(len, words), initial=0))
    pairs = set(zip(sum(words, []), tokenized.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(tokenized.hashes()))
    with patch.object(hashing, "_STRETCH", re.compile(r".{1,3}[^\W_]*", re.DOTALL)):
        assert (
            hashing.TokenizedTexts(texts).hashes().tolist()
            == tokenized.hashes().tolist()
        )
