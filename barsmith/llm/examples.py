"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import WordSpans, mix, shingles, text_blocks

#: Of a longer text one piece of so many characters is learned from; it is scored whole all the same.
MAX_CHARS = 12_000


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sample_examples(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[pd.DataFrame, dict]:
    """Up to ``per_label`` different documents of each ``label`` in ``labels`` (doc_id,
    label), as text and label in a fixed order, and how many documents have
    each label in all.

    Which are taken depends on the hash of their id only. Null labels and null
    texts are left out, and so are near copies of a text already taken, whose
    chance words would else seem to tell the labels apart.
    """
    labels = labels.select("doc_id", "label").filter("label is not null")
    shares = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not shares:
        return pd.DataFrame({"text": [], "label": []}), shares
    order = (F.xxhash64("doc_id"), "doc_id")
    parts = [labels.filter(F.col("label") == label).orderBy(*order).limit(per_label) for label in sorted(shares)]
    chosen = reduce(DataFrame.unionAll, parts)
    # At most ``per_label`` rows for each label, so this side is small for any corpus.
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - MAX_CHARS, F.lit(0)) + 1).cast("int")
    rows = (docs.select("doc_id", F.substring("text", start, F.lit(MAX_CHARS)).alias("text")).filter("text is not null")
            .join(F.broadcast(chosen), "doc_id").toPandas())
    rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
    rows = rows.sample(frac=1, random_state=7).reset_index(drop=True)
    return rows[first_copies(list(rows["text"]))][["text", "label"]].reset_index(drop=True), shares


def first_copies(texts: list[str], sketches: int = 4) -> np.ndarray:
    """Whether each text shares none of its shingles' minimal hashes with an earlier text."""
    seen, first = set(), np.ones(len(texts), bool)
    for start, block in text_blocks(texts):
        spans = WordSpans(block)
        hashes = spans.hashes()
        for i, (a, b) in enumerate(zip(spans.offsets[:-1], spans.offsets[1:])):
            grams = shingles(hashes[a:b])
            lowest = {(k, int(mix(grams + np.uint64(k)).min())) for k in range(sketches) if len(grams)}
            first[start + i] = not lowest & seen
            seen |= lowest
    return first
