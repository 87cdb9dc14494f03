"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of bytes other than space and the control characters from tab
to carriage return. Hashes depend only on the word's bytes, so every task and
every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random but fixed."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x = x ^ (x >> np.uint64(29))
    x = x * _BASE
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_blocks(texts, max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into blocks of about ``max_bytes``, each with the
    position of its first text; null counts as an empty text."""
    start, block, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if block and size + len(raw) > max_bytes:
            yield start, block
            start, block, size = i, [], 0
        block.append(raw)
        size += len(raw)
    if block:
        yield start, block


class WordSpans:
    """The words of a block of texts: byte spans, hashes, and the range of
    words that belongs to each text. With ``letters``, words are runs of
    letters instead, and A-Z count as a-z; every non-ASCII character is a letter."""

    def __init__(self, block: list[bytes], letters: bool = False):
        raw = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
        if letters:
            raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
            space = (raw < 97) | ((raw > 122) & (raw < 128))
        else:
            space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.raw, self.starts, self.ends = raw, edges[0::2], edges[1::2]
        lengths = np.fromiter(map(len, block), np.int64, len(block)) + 1
        self.text_starts = np.concatenate([[0], np.cumsum(lengths)])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        up, _ = _power_tables(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the given byte spans, by default of the words."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        _, down = _power_tables(len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def shingles(hashes: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of every run of ``words`` words of one text; a shorter text that
    has words is one shingle."""
    if len(hashes) == 0:
        return hashes
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = total * _STEP + hashes[i : i + len(total)]
    return mix(total)


def number_repeats(values: np.ndarray) -> np.ndarray:
    """Tell repeats of a value within one text apart, by folding into each the
    count of its earlier occurrences; the first occurrence keeps its value."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(values) else np.zeros(0, bool)
    if first.all():
        return values
    position = np.arange(len(values))
    earlier = np.empty(len(values), np.uint64)
    earlier[order] = position - np.maximum.accumulate(np.where(first, position, 0))
    return np.where(earlier > 0, mix(values + earlier * _BASE), values)
