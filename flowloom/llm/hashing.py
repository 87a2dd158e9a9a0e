"""Vectorised 64-bit word hashes and rolling hashes that are deterministic across machines."""

import re
from collections.abc import Sequence

import numpy as np

STEM_LETTERS = 5
_STRETCH = re.compile(r".{1,500000}[^\W_]*", re.DOTALL)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``. Use ``.view("U1")`` to convert them back to characters."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any contiguous range in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each range ``[start, end)``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values, indexed by start offset."""
        return self.between(slice(None, -length), slice(length, None))


class TokenizedTexts:
    """Hashed lowercase alphanumeric tokens for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    Characters are processed in chunks, so memory use for a very long text scales only with its word count.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        lowercased = [text.lower() for text in texts]
        chunk_tokens = [
            _tokenize_chunk(chunk)
            for chunk in _STRETCH.finditer(" ".join(lowercased) + " ")
        ]
        starts, self._hashes, self._stem_hashes = map(
            np.concatenate, zip(*chunk_tokens, strict=True)
        )
        self.bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in lowercased)])
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return self._hashes

    def stem_hashes(self) -> np.ndarray:
        """Return one hash per word, computed from its first ``STEM_LETTERS`` characters."""
        return mix64(self._stem_hashes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def _tokenize_chunk(chunk: re.Match) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    characters = code_points(chunk[0])
    boundaries = np.flatnonzero(
        np.diff(np.char.isalnum(characters.view("U1")), prepend=False, append=False)
    )
    starts = boundaries[::2]
    ends = boundaries[1::2]
    hasher = RollingHash(characters)
    stem_ends = np.minimum(ends, starts + STEM_LETTERS)
    return (
        chunk.start() + starts,
        hasher.between(starts, ends),
        hasher.between(starts, stem_ends),
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
