"""Show how the filters of a corpus act together: what each removes in any order
of filters, what only it removes, and what it costs in good documents.

Texts are measured by one pass of a finite-state transducer over their UTF-8
bytes. Its table maps a state (between or inside words) and a byte to actions,
such as counting a code point or opening a word. Word spans go into a hash table,
where equal hashes are checked byte by byte, so the count of different words is exact.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.words import mix, text_blocks
from barsmith.session import materialise

OPENS, CLOSES, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
SPACES, SYMBOLS = b" \t\n\v\f\r", b"#$%&*|"
MEASURES = ["words", "distinct_words", "capitals", "code_points", "symbols"]
MEASURED = "doc_id long, source string, digest binary, " + ", ".join(f"{name} long" for name in MEASURES)
#: Longer words are hashed and compared one at a time.
LONG_WORD = 64


def transducer() -> np.ndarray:
    """The actions for each state (0: between words, 1: inside a word) and byte.
    A space leads to state 0, any other byte to state 1."""
    actions = np.zeros((2, 256), np.uint8)
    byte = np.arange(256)
    space = np.isin(byte, list(SPACES))
    actions[0, ~space] |= OPENS
    actions[1, space] |= CLOSES
    actions[:, (byte >= ord("A")) & (byte <= ord("Z"))] |= CAPITAL
    actions[:, (byte & 0xC0) != 0x80] |= CODE_POINT
    actions[:, np.isin(byte, list(SYMBOLS))] |= SYMBOL
    return actions


ACTIONS = transducer()


class WordTable:
    """A hash table with open addressing for the words of many texts, filled with
    all words at once. Each word is kept once per text."""

    def __init__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray):
        self.raw, self.starts, self.lengths, self.texts = raw, starts, ends - starts, texts
        padded = np.concatenate([raw, np.zeros(8, np.uint8)])
        # Eight bytes from every position on, read as one number.
        self.eights = np.ndarray(len(raw), "<u8", padded, strides=(1,))
        self.hashes = self._hash()

    def _piece(self, words: np.ndarray, offset: int) -> np.ndarray:
        left = np.clip(self.lengths[words] - offset, 0, 8).astype(np.uint64)
        mask = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left * np.uint64(8) % np.uint64(64))) - np.uint64(1))
        return self.eights[self.starts[words] + offset] & mask

    def _bytes(self, word: int) -> bytes:
        return self.raw[self.starts[word] : self.starts[word] + self.lengths[word]].tobytes()

    def _hash(self) -> np.ndarray:
        hashes = mix(self.texts.astype(np.uint64) << np.uint64(32) | self.lengths.astype(np.uint64))
        for offset in range(0, LONG_WORD, 8):
            words = np.flatnonzero((self.lengths > offset) & (self.lengths <= LONG_WORD))
            hashes[words] = mix(hashes[words] ^ self._piece(words, offset))
        for word in np.flatnonzero(self.lengths > LONG_WORD):
            hashes[word] ^= np.uint64(hash(self._bytes(word)) & 0xFFFFFFFFFFFFFFFF)
        return hashes

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` are of one text and have the same bytes."""
        equal = (self.hashes[a] == self.hashes[b]) & (self.texts[a] == self.texts[b]) & (self.lengths[a] == self.lengths[b])
        open_pairs = equal & (a != b)
        for offset in range(0, LONG_WORD, 8):
            at = np.flatnonzero(open_pairs & equal & (self.lengths[a] > offset) & (self.lengths[a] <= LONG_WORD))
            equal[at] = self._piece(a[at], offset) == self._piece(b[at], offset)
        for at in np.flatnonzero(open_pairs & (self.lengths[a] > LONG_WORD)):
            equal[at] = self._bytes(a[at]) == self._bytes(b[at])
        return equal

    def first_of_kind(self) -> np.ndarray:
        """Whether each word got a slot of its own, one for each different word of a text."""
        mask = (1 << (2 * len(self.starts)).bit_length()) - 1
        slots, held = np.full(mask + 1, -1), np.zeros(len(self.starts), bool)
        waiting, at = np.arange(len(self.starts)), (self.hashes & np.uint64(mask)).astype(np.int64)
        while len(waiting):
            free = slots[at] < 0
            slots[at[free]] = waiting[free]  # of several claims one stays
            holders = slots[at]
            held[waiting[holders == waiting]] = True
            others = ~self._equal(waiting, holders)
            waiting, at = waiting[others], (at[others] + 1) & mask
        return held


def measure_block(block: list[bytes]) -> np.ndarray:
    """The measures of each text of a block, one row per text."""
    raw = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
    inside = np.concatenate([[0], ACTIONS[0, raw[:-1]] & OPENS]).astype(np.uint16)
    actions = ACTIONS.ravel()[inside << np.uint16(8) | raw]
    text_starts = np.concatenate([[0], np.cumsum([len(text) + 1 for text in block[:-1]], dtype=np.int64)]).astype(np.int64)
    starts, ends = np.flatnonzero(actions & OPENS), np.flatnonzero(actions & CLOSES)
    texts = np.searchsorted(text_starts, starts, "right") - 1
    first = WordTable(raw, starts, ends, texts).first_of_kind()
    count = lambda action: np.add.reduceat((actions & action) != 0, text_starts, dtype=np.int64)
    return np.stack([np.bincount(texts, minlength=len(block)), np.bincount(texts[first], minlength=len(block)),
                     count(CAPITAL), count(CODE_POINT) - 1, count(SYMBOL)], axis=1)


def _measure(batches):
    for batch in batches:
        for start, block in text_blocks(batch["text"]):
            rows = batch.iloc[start : start + len(block)][["doc_id", "source"]]
            digests = [hashlib.sha256(text).digest() for text in block]
            yield rows.assign(digest=digests, **dict(zip(MEASURES, measure_block(block).T)))


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, source, the SHA-256 of the text, and its words, different words,
    capitals A-Z, code points and characters of ``#$%&*|``. Null counts as an empty text."""
    return docs.select("doc_id", "source", "text").mapInPandas(_measure, MEASURED)


#: The filters by letter, as the condition under which a text fails. Copies of
#: another document are found apart, by ``COPIES``.
FAILS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
}
COPIES = "E"


def failed_filters(measured: DataFrame, fails: dict[str, str] = FAILS) -> Column:
    """The filters that a text fails, as one bit each, in the order of ``fails``."""
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(fails.values())]
    return sum(bits[1:], bits[0])


def failure_patterns(judged: DataFrame, copy_bit: int) -> DataFrame:
    """For each part and set of failed filters, how many documents there are (n), and
    how many of them are ``good`` and ``toxic``.

    ``judged`` holds doc_id, part, digest, failed, good and toxic. All but the
    document of smallest doc_id among those of one digest fail ``copy_bit`` too. They
    are counted as all documents less the first ones, so no group of copies ever meets.
    """
    kept = ["part", "failed", "good", "toxic"]
    first = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *kept)).alias("first")).select("first.*")
    counted = (judged.select(*kept, F.lit(1).alias("n")).withColumn("failed", F.col("failed") + copy_bit)
               .union(first.select(*kept, F.lit(1)))
               .union(first.select("part", F.col("failed") + copy_bit, "good", "toxic", F.lit(-1))))
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def filter_interactions(patterns: DataFrame, letters: str) -> DataFrame:
    """What each step of every order of the filters does to the documents of each part.

    ``patterns`` comes from ``failure_patterns``; bit i stands for ``letters[i]``. ``shapley``
    is what the step's filter removes in all orders together: a document that
    fails k filters falls to each of them in one k-th of all orders.
    """
    steps = [(order, step + 1, sum(1 << letters.index(x) for x in order[:step]), 1 << letters.index(order[step]))
             for order in map("".join, permutations(letters)) for step in range(len(letters))]
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("filter_order", "step", "before", "own"), row)]) for row in steps])
    rows = patterns.withColumn("at", F.explode(table)).select("*", "at.*")
    fell = F.col("failed").bitwiseAND(F.col("before")) != 0
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    share = F.col("n") * F.expr(f"{factorial(len(letters))} div greatest(bit_count(failed), 1)")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fell & ~fails).alias("kept"), total(~fell & fails).alias("removed"), total(fell & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(~fell & fails, "good").alias("good_lost"),
        total(~fell & fails, "toxic").alias("toxic_lost"), F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five filters over ``docs`` (doc_id, text, source) for each source.

    A removes texts under 200 words, B those with fewer than 50 different words in 100,
    C those with more than 2 capitals in 100 characters, D those with a symbol and E
    copies of a document of smaller doc_id. ``labels`` (doc_id, quality, toxic) tell what
    is lost. A null source counts as an empty one, a null text too; rows that repeat a
    doc_id and its text are copies of one another. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(to)
                                           for c, to in (("quality", "good"), ("toxic", "toxic"))])
    measured = measure_texts(docs)
    judged = (measured.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "digest", failed_filters(measured).alias("failed"))
              .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    return filter_interactions(failure_patterns(materialise(judged), 1 << len(FAILS)), "".join(FAILS) + COPIES)


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters act together on the documents in ``folder``, by source."""
    return audit_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
