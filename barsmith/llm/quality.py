"""Score the quality of texts with a convolutional network over their bytes.

Each text is covered by overlapping chunks of bytes. Learned filters answer to
every chunk, the strongest answer of each filter over the whole text is kept, and
those answers make one probability. A byte that only repeats what stood shortly
before it has an embedding of its own, so filters can see repetition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.examples import in_fold, sample_examples
from barsmith.llm.toxicity import learned_labels
from barsmith.llm.words import text_blocks

PER_LABEL = 1_200
THRESHOLD = 0.3
#: A chunk is two steps long, so neighbours overlap by half.
STEP, CHANNELS, FILTERS = 16, 8, 24
#: A byte is a repeat if it and the bytes before it equal those up to so far back.
LONGEST_PERIOD, LEAST_RUN = 24, 8


def byte_codes(raw: np.ndarray) -> np.ndarray:
    """Each byte's value, plus 256 where the text repeats itself."""
    repeats = np.zeros(len(raw), bool)
    for period in range(1, min(LONGEST_PERIOD, len(raw) - 1) + 1):
        run = raw[period:] == raw[:-period]
        for width in (1, 2, 4):  # true where this and the 7 bytes before it are equal
            run[width:] &= run[:-width]
            run[:width] = False
        repeats[period:] |= run
    return raw + np.where(repeats, 256, 0).astype(np.int64)


def pack(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the texts in rows of ``STEP`` bytes, and the first row of each
    text. A text starts a row of its own and ends with an empty row."""
    rows = np.array([-(-len(raw) // STEP) + 1 for raw in block])
    starts = np.concatenate([[0], np.cumsum(rows)])
    codes = np.full((starts[-1], STEP), 512, np.int64)
    flat = codes.ravel()
    for raw, start in zip(block, starts):
        flat[start * STEP : start * STEP + len(raw)] = byte_codes(np.frombuffer(raw, np.uint8))
    return codes, starts


class ByteNetwork:
    """Byte embeddings, filters over chunks, and the weights of their strongest answers."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        self.parts = {
            "embedding": draw(0, 0.5, (513, CHANNELS)).astype(np.float32),
            "filters": draw(0, 0.1, (2 * STEP * CHANNELS, FILTERS)).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "weights": draw(0, 0.3, FILTERS).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }
        self.parts["embedding"][512] = 0
        self.offset = 0.0

    def _answers(self, codes: np.ndarray) -> np.ndarray:
        """Every filter's answer to the chunk that begins at each row."""
        rows = self.parts["embedding"][codes].reshape(len(codes), -1)
        half = STEP * CHANNELS
        answers = rows @ self.parts["filters"][:half]
        answers[:-1] += (rows @ self.parts["filters"][half:])[1:]
        return np.tanh(answers + self.parts["shift"])

    def scores(self, block: list[bytes]) -> np.ndarray:
        """The chance of label 1 for each text."""
        codes, starts = pack(block)
        strongest = np.maximum.reduceat(self._answers(codes), starts[:-1])
        logit = strongest @ self.parts["weights"] + self.parts["bias"] + self.offset
        return 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, share: float, steps: int = 600, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the log loss, by batches. ``share`` is that of label 1 among
        all labelled texts, which the scores of a balanced sample are shifted to."""
        raw = [text.encode("utf-8", "replace") for text in texts]
        packed = [pack([text])[0] for text in raw]
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        square = {k: np.zeros_like(v) for k, v in self.parts.items()}
        order, turn = np.random.default_rng(3), 0
        epochs = max(1, round(steps * batch / len(raw)))
        for epoch in range(epochs):
            ids = order.permutation(len(raw))
            for at in range(0, len(ids), batch):
                some = ids[at : at + batch]
                slopes = self._slopes([packed[i] for i in some], labels[some])
                turn += 1
                for k, slope in slopes.items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope**2 - square[k])
                    pace = rate * (1 - epoch / epochs)
                    self.parts[k] -= pace * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)
                self.parts["embedding"][512] = 0
        seen = labels.mean()
        self.offset = float(np.log(share / (1 - share)) - np.log(seen / (1 - seen)))

    def _slopes(self, texts: list[np.ndarray], labels: np.ndarray) -> dict:
        """Gradients of the mean loss. Only the chunks with the strongest answers have a part in it."""
        codes = np.concatenate(texts)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        answers = self._answers(codes)
        best = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:])])
        strongest = np.take_along_axis(answers, best, axis=0)
        logit = strongest @ self.parts["weights"] + self.parts["bias"]
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.parts["weights"] * (1 - strongest**2)
        chunks = np.concatenate([codes[best], codes[np.minimum(best + 1, len(codes) - 1)]], axis=2)
        inputs = self.parts["embedding"][chunks]
        filters = self.parts["filters"].reshape(2 * STEP, CHANNELS, FILTERS)
        embedding = np.zeros_like(self.parts["embedding"])
        np.add.at(embedding, chunks, back[:, :, None, None] * filters.transpose(2, 0, 1)[None])
        return {
            "embedding": embedding,
            "filters": np.einsum("nf,nfpc->pcf", back, inputs).reshape(-1, FILTERS),
            "shift": back.sum(axis=0),
            "weights": error @ strongest + 1e-4 * self.parts["weights"],
            "bias": np.array([error.sum()]),
        }


def quality_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the chance, from 0 to 1, that a whole
    text is of quality, by what documents in ``labels`` (doc_id, label) teach.

    Null and empty texts get the score of an empty chunk. Where only one label
    is in the sample, every text gets it; with none at all, 1.
    """
    sample, shares = sample_examples(docs, labels, PER_LABEL)
    network = ByteNetwork()
    if sample["label"].nunique() < 2:
        return lambda text: F.lit(float(next(iter(sample["label"]), 1)))
    network.fit(list(sample["text"]), sample["label"].to_numpy(float), shares[1] / (shares[0] + shares[1]))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.scores(block) for _, block in text_blocks(texts)] or [np.zeros(0)]))

    return F.pandas_udf(score, "double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and quality score of every document; see ``quality_scorer``."""
    return docs.select("doc_id", quality_scorer(docs, labels)(F.col("text")).alias("score"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), learned_labels(spark, folder, "quality"))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
