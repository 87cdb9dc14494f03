"""Find toxic spans with a linear-chain conditional random field, and score
documents by them.

Only documents are labelled, so token labels are derived first: a token is toxic
if its word or stem is found in toxic documents far more often than chance
allows. The field learns from those tokens how toxic words are spelled and how
they follow each other. Forward-backward marginals then give each word of a text
its chance to be part of a toxic span.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.examples import in_fold, sample_examples
from barsmith.llm.words import WordSpans, text_blocks

PER_LABEL = 2_500
SLOTS = 1 << 20
STEMS = (4, 5, 6)
#: Texts are cut into chains of so many words; chains are independent.
CHAIN = 64
#: So many chains with toxic words are learned from at most.
CHAINS = 2_000
#: Log-likelihood gain that makes a word or stem count as toxic, and the least share of toxic documents among its own.
LEAST_GAIN, LEAST_SHARE = 11.0, 0.9
THRESHOLD = 0.5
SPAN = "array<struct<start:int,end:int>>"


def token_features(spans: WordSpans) -> np.ndarray:
    """Slots of each word's features: the word, its stems and its last three bytes."""
    starts, ends = spans.starts, spans.ends
    columns = [spans.hashes()]
    columns += [spans.hashes(starts, np.minimum(starts + n, ends)) for n in STEMS]
    columns += [spans.hashes(np.maximum(ends - 3, starts), ends)]
    salts = np.arange(1, len(columns) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((np.stack(columns, axis=1) ^ salts) >> np.uint64(44)).astype(np.int64)


def derive_token_labels(features: np.ndarray, docs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for tokens one of whose features marks toxic documents. ``docs``: each
    token's document; ``toxic``: each document's label."""
    share = toxic.mean()
    marks = np.zeros(SLOTS, bool)
    for column in range(features.shape[1] - 1):
        seen = np.unique(docs * SLOTS + features[:, column])
        slots, bad = seen % SLOTS, toxic[seen // SLOTS]
        hits = np.bincount(slots, bad, SLOTS)
        total = np.bincount(slots, minlength=SLOTS)
        part = np.clip(hits / np.maximum(total, 1), 1e-9, 1 - 1e-9)
        gain = hits * np.log(part / share) + (total - hits) * np.log((1 - part) / (1 - share))
        marks |= (gain > LEAST_GAIN) & (part > max(LEAST_SHARE, share))
    return (marks[features[:, :-1]].any(axis=1) & toxic[docs].astype(bool)).astype(float)


def chains(offsets: np.ndarray) -> np.ndarray:
    """Word positions by chain, -1 after a chain's last word."""
    starts = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(offsets[:-1], offsets[1:])] or [np.zeros(0, np.int64)])
    ends = np.minimum(starts + CHAIN, offsets[np.searchsorted(offsets, starts, side="right")]) if len(starts) else starts
    at = starts[:, None] + np.arange(CHAIN)
    return np.where(at < ends[:, None], at, -1).astype(np.int64)


def marginals(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance to be toxic, and the expected number of moves between
    the states, by the forward-backward algorithm over all chains at once.

    ``scores``: a row for each place in the chains and a column for each chain,
    with a word's log-odds by its features, 0 where not ``used``; ``moves``: the
    weight of going from one state to another.
    """
    toxic = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    clean = 1 - toxic + 1e-13
    (stay_clean, turn_toxic), (turn_clean, stay_toxic) = np.exp(moves)
    ahead, behind = np.empty_like(toxic), np.full_like(toxic, 0.5)
    state = ahead[0] = toxic[0]
    for t in range(1, len(scores)):
        up = toxic[t] * (state * stay_toxic + (1 - state) * turn_toxic)
        down = clean[t] * (state * turn_clean + (1 - state) * stay_clean)
        state = ahead[t] = up / (up + down)
    for t in range(len(scores) - 2, -1, -1):
        up, down = behind[t + 1] * toxic[t + 1], (1 - behind[t + 1]) * clean[t + 1]
        into_toxic, into_clean = up * stay_toxic + down * turn_clean, up * turn_toxic + down * stay_clean
        behind[t] = np.where(used[t + 1], into_toxic / (into_toxic + into_clean), 0.5)
    up, down = ahead * behind, (1 - ahead) * (1 - behind)
    first = np.stack([1 - ahead[:-1], ahead[:-1]])
    second = np.stack([(clean * (1 - behind))[1:], (toxic * behind)[1:]])
    pairs = first[:, None] * second[None] * np.exp(moves)[:, :, None, None]
    return up / (up + down), (pairs / pairs.sum(axis=(0, 1)) * used[1:]).sum(axis=(2, 3))


class ToxicSpanModel:
    """Feature and transition weights of the field, and how span chances make a document's score."""

    def __init__(self, texts: list[str], labels: np.ndarray, rounds: int = 30):
        self.weights, self.moves = np.zeros(SLOTS), np.zeros((2, 2))
        self.document = np.array([-3.0, 0.0, 0.0])
        toxic = np.asarray(labels, float)
        if not 0 < toxic.sum() < len(toxic):
            self.document = np.array([20.0 if len(toxic) and toxic.all() else -20.0, 0.0, 0.0])
            return
        features, docs, rows, base, words = [], [], [], 0, 0
        for start, block in text_blocks(texts):
            spans = WordSpans(block, letters=True)
            features.append(token_features(spans))
            docs.append(start + np.repeat(np.arange(len(block)), np.diff(spans.offsets)))
            at = chains(spans.offsets)
            rows.append(np.where(at >= 0, at + words, -1))
            words += len(features[-1])
        features, docs, rows = np.concatenate(features), np.concatenate(docs), np.concatenate(rows)
        self._fit_field(features, derive_token_labels(features, docs, toxic), rows, rounds)
        self._fit_documents(np.concatenate([self.evidence(block)[0] for _, block in text_blocks(texts)]), toxic)

    def _fit_field(self, features: np.ndarray, truth: np.ndarray, rows: np.ndarray, rounds: int) -> None:
        """Gradient ascent on the likelihood of the token labels. All chains
        with a toxic word take part, up to ``CHAINS``, and three times as many others."""
        hit = np.where(rows >= 0, truth[rows], 0).any(axis=1)
        rows = np.concatenate([rows[hit][:CHAINS], rows[~hit][: 3 * CHAINS]]).T
        used = rows >= 0
        truth = np.where(used, truth[rows], 0)
        pair = truth[:-1] * 2 + truth[1:]
        seen_moves = np.bincount(pair[used[1:]].astype(int), minlength=4).reshape(2, 2)
        inside = features[rows[used]]
        scores = np.zeros(rows.shape)
        squares, move_squares = np.full(SLOTS, 1e-3), np.full((2, 2), 1e-3)
        for _ in range(rounds):
            scores[used] = self.weights[inside].sum(axis=1)
            chance, moved = marginals(scores, used, self.moves)
            error = np.repeat((truth - chance)[used], inside.shape[1])
            slope = np.bincount(inside.ravel(), error, SLOTS) - 0.01 * self.weights
            squares += slope**2
            self.weights += 0.5 * slope / np.sqrt(squares)
            slope = seen_moves - moved - 0.01 * self.moves
            move_squares += slope**2
            self.moves += 0.2 * slope / np.sqrt(move_squares)

    def _fit_documents(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the labels on each document's evidence."""
        inputs = np.column_stack([np.ones(len(evidence)), evidence])
        for _ in range(40):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ self.document, -30, 30)))
            curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.5 * np.eye(3)
            step = np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.5 * self.document)
            self.document += step / max(1, np.abs(step).max())

    def evidence(self, block: list[bytes]) -> tuple[np.ndarray, WordSpans, np.ndarray]:
        """For each text its likeliest toxic word's chance and the log of the
        number of toxic words to expect; the words; the chance of each."""
        spans = WordSpans(block, letters=True)
        chance = np.zeros(len(spans.starts))
        if len(chance):
            rows = chains(spans.offsets).T
            used = rows >= 0
            scores = np.where(used, self.weights[token_features(spans)].sum(axis=1)[rows], 0)
            chance[rows[used]] = marginals(scores, used, self.moves)[0][used]
        doc = np.repeat(np.arange(len(block)), np.diff(spans.offsets))
        highest = np.zeros(len(block))
        np.maximum.at(highest, doc, chance)
        expected = np.bincount(doc, np.where(chance > 0.2, chance, 0), len(block))
        return np.column_stack([highest, np.log1p(expected)]), spans, chance

    def score(self, block: list[bytes]) -> tuple[np.ndarray, list]:
        """Each text's score, and its toxic spans as character offsets."""
        evidence, spans, chance = self.evidence(block)
        scores = 1 / (1 + np.exp(-np.clip(self.document[0] + evidence @ self.document[1:], -30, 30)))
        found: list = [[] for _ in block]
        hits = np.flatnonzero(chance >= THRESHOLD)
        if len(hits):
            chars = np.concatenate([[0], np.cumsum((spans.raw & 0xC0) != 0x80)])
            doc = np.searchsorted(spans.offsets, hits, side="right") - 1
            for i, d in zip(hits, doc):
                start, end = (int(chars[x[i]] - chars[spans.text_starts[d]]) for x in (spans.starts, spans.ends))
                if found[d] and i - 1 == last:
                    found[d][-1]["end"] = end
                else:
                    found[d].append({"start": start, "end": end})
                last = i
        return scores, found


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to each whole text's score from 0 to 1 and
    its toxic spans, by what documents in ``labels`` (doc_id, label) teach.

    Null and empty texts get the score of a text without toxic words. Without
    examples of both labels, every text gets the one label there is, or 0.
    """
    sample, _ = sample_examples(docs, labels, PER_LABEL)
    shared = docs.sparkSession.sparkContext.broadcast(ToxicSpanModel(list(sample["text"]), sample["label"].to_numpy(float)))

    def score(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [np.zeros(0)], []
        for _, block in text_blocks(texts):
            one = shared.value.score(block)
            scores.append(one[0])
            spans += one[1]
        return pd.DataFrame({"score": np.concatenate(scores), "spans": spans})

    return F.pandas_udf(score, f"score double, spans {SPAN}")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score and toxic spans (character offsets) of every document; see ``toxicity_scorer``."""
    return docs.select("doc_id", toxicity_scorer(docs, labels)(F.col("text")).alias("found")).select("doc_id", "found.*")


def learned_labels(spark: SparkSession, folder: str, name: str, folds: int = 5, kept_back: int = 0) -> DataFrame:
    """Labels of the documents that models may learn from: those of one fold are kept back to measure them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter(~in_fold(folds, kept_back)).select("doc_id", F.col(name).alias("label"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), learned_labels(spark, folder, "toxic"))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
