"""Find benchmark items inside documents, however long the documents are.

Items are dealt into classes by their number of five-word shingles. For each class
a document is covered by overlapping windows of about the items' size, so that an
item makes up a good part of the window it stands in, and their minimal hashes
agree often. Whatever agrees is checked exactly: an item is found if the document
holds enough of its shingles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.words import WordSpans, mix, shingles, text_blocks

CONTAINMENT = 0.8
#: Minimal hashes of an item and of a window.
HASHES = 40
#: Items of up to so many shingles are looked up by all of them, which are fewer than the hashes.
SHORT = 8
#: Items are searched in blocks of about so many characters, each of which every task holds in memory.
BLOCK_CHARS = 16_000_000
FOUND = "array<struct<item_id:long,containment:double>>"
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)


class _Keys:
    """Which items have a key. Most keys that no item has are turned away by a bit table."""

    def __init__(self, keys: np.ndarray, items: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]
        self.bits = np.uint64((1 << min(26, max(12, int(len(keys)).bit_length() + 5))) - 1)
        self.seen = np.zeros(int(self.bits) + 1, bool)
        self.seen[keys & self.bits] = True

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` and the items that have the key there."""
        at = np.flatnonzero(self.seen[keys & self.bits])
        low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        count = high - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.items[np.repeat(low, count) + within]


class ItemIndex:
    """Benchmark items by size class, with the minimal hashes to find them by."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.shingles = [], []
        for start, block in text_blocks(texts):
            spans = WordSpans(block)
            hashes = spans.hashes()
            for i, (a, b) in enumerate(zip(spans.offsets[:-1], spans.offsets[1:])):
                if b > a:
                    self.ids.append(ids[start + i])
                    self.shingles.append((b - a, np.unique(shingles(hashes[a:b]))))
        #: Items with less than five words, by their number of words.
        self.words = {n: self._keys_of(lambda words, own, n=n: words == n) for n in {w for w, _ in self.shingles if w < 5}}
        self.short = self._keys_of(lambda words, own: words >= 5 and len(own) <= SHORT)
        self.classes = {}
        widths = np.array([1 << (len(own) - 1).bit_length() if len(own) > SHORT else 0 for _, own in self.shingles], np.int64)
        for width in sorted(set(widths[widths > 0].tolist())):
            members = np.flatnonzero(widths == width)
            least = np.stack([(self.shingles[i][1][:, None] * _FACTORS).min(axis=0) for i in members])
            self.classes[width] = _Keys(least.ravel(), np.repeat(members, HASHES))

    def _keys_of(self, wanted: Callable) -> _Keys:
        members = [i for i, (words, own) in enumerate(self.shingles) if wanted(words, own)]
        own = [self.shingles[i][1] for i in members]
        return _Keys(np.concatenate(own or [np.zeros(0, np.uint64)]), np.repeat(np.array(members, np.int64), list(map(len, own))))

    def find(self, block: list[bytes], least: float) -> list[list[dict]]:
        """The items in each text, with the share of the item's shingles that the text holds."""
        spans = WordSpans(block)
        hashes = spans.hashes()
        by_text = [hashes[a:b] for a, b in zip(spans.offsets[:-1], spans.offsets[1:])]
        series = [shingles(words) if len(words) >= 5 else words[:0] for words in by_text]
        found: list[list[dict]] = [[] for _ in block]
        for text, item in sorted(self._candidates(series)):
            own = self.shingles[item][1]
            share = np.isin(own, series[text]).mean()
            if share >= least - 1e-9:
                found[text].append({"item_id": self.ids[item], "containment": float(share)})
        for n, keys in self.words.items():
            for text, words in enumerate(by_text):
                if len(words) >= n:
                    for item in np.unique(keys.matches(shingles(words, n))[1]):
                        found[text].append({"item_id": self.ids[item], "containment": 1.0})
        return found

    def _candidates(self, series: list[np.ndarray]) -> set[tuple[int, int]]:
        lengths = np.array(list(map(len, series)))
        every = np.concatenate(series)
        pairs: set[tuple[int, int]] = set()
        if not len(every):
            return pairs
        at, items = self.short.matches(every)
        pairs.update(zip(np.repeat(np.arange(len(series)), lengths)[at].tolist(), items.tolist()))
        if not self.classes:
            return pairs
        # Cells are as wide as the smallest class; those of larger classes are made of them.
        size = min(self.classes)
        filled = np.flatnonzero(lengths)
        cells = -(-lengths[filled] // size)
        starts = np.repeat(np.cumsum(lengths)[filled] - lengths[filled], cells) + _within(cells) * size
        layout = {}
        for width in self.classes:
            wide = -(-cells // (width // size))
            owner = np.repeat(np.arange(len(filled)), wide)
            firsts = np.repeat(np.cumsum(cells) - cells, wide) + _within(wide) * (width // size)
            layout[width] = firsts, filled[owner], np.append(owner[1:] == owner[:-1], False)
        for factor in _FACTORS:
            least = np.minimum.reduceat(every * factor, starts)
            for width, keys in self.classes.items():
                firsts, text, more = layout[width]
                cell = np.minimum.reduceat(least, firsts)
                window = np.minimum(cell, np.where(more, np.append(cell[1:], _NONE), _NONE))
                at, items = keys.matches(window)
                pairs.update(zip(text[at].tolist(), items.tolist()))
        return pairs


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def item_finders(benchmark: DataFrame, least: float = CONTAINMENT) -> list[Callable[[Column], Column]]:
    """For each block of ``benchmark`` (item_id, text) a function from a text
    column to the block's items that the text holds."""
    items = benchmark.select("item_id", "text").filter("text is not null and item_id is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    return [_finder(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), least) for block in range(blocks)]


def _finder(items: DataFrame, least: float) -> Callable[[Column], Column]:
    rows = items.toPandas()
    index = items.sparkSession.sparkContext.broadcast(ItemIndex(list(rows["item_id"]), list(rows["text"])))

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([found for _, block in text_blocks(texts) for found in index.value.find(block, least)], dtype=object)

    return F.pandas_udf(find, FOUND)


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """doc_id, item_id and containment for every item that a document holds: at
    least ``least`` of the item's different five-word shingles stand in it.

    An item of less than five words must stand in the document as a whole. Null
    texts and texts without words hold nothing and aren't held by any; items
    without an id are left out. Repeated rows give repeated results.
    """
    parts = [docs.select("doc_id", F.explode(finder(F.col("text"))).alias("found")) for finder in item_finders(benchmark, least)]
    found = docs.sparkSession.createDataFrame([], f"doc_id long, found {FOUND[6:-1]}")
    for part in parts:
        found = found.unionAll(part)
    return found.select("doc_id", "found.item_id", "found.containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for finder in item_finders(benchmark, least):
        docs = docs.filter(F.size(finder(F.col("text"))) == 0)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in every document."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
