"""Tell the language of texts in two steps: first the family, then the language.

Languages of one family look alike, so within a family a linear support vector
machine for each pair of languages decides between just those two, by features
that part them, and the language that wins most pairs is taken.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.examples import in_fold, sample_examples
from barsmith.llm.words import text_blocks

#: Language codes by family; any other label is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "turkic": ("tr", "az", "kk", "ky", "uz", "tk", "tt"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "gu", "pa", "si"),
    "finno-ugric": ("fi", "et", "hu"),
    "semitic": ("ar", "he", "mt", "am"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNDETERMINED = "und"
PER_LANGUAGE = 700
SLOTS = 4_096


def letter_features(block: list[bytes]) -> np.ndarray:
    """For each text the square roots of its shares of byte pairs and triples, in
    ``SLOTS`` slots. A-Z count as a-z; anything but letters counts as a space."""
    raw = np.frombuffer(b"\n".join(block) + b"\n\n\n", np.uint8)
    raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    raw = np.where((raw < 97) | ((raw > 122) & (raw < 128)), np.uint8(32), raw).astype(np.uint32)
    lengths = np.fromiter(map(len, block), np.int64, len(block)) + 1
    row = np.repeat(np.arange(len(block)) * SLOTS, lengths)
    pair = raw[:-2] * np.uint32(259) + raw[1:-1]
    triple = pair * np.uint32(263) + raw[2:] + np.uint32(1 << 28)
    counts = np.zeros(len(block) * SLOTS)
    for gram in (pair, triple):
        slots = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(row + slots[: len(row)], minlength=len(counts))
    counts = counts.reshape(len(block), SLOTS)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_svm(inputs: np.ndarray, sides: np.ndarray, rounds: int = 150, rate: float = 0.5) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine for sides
    -1 and 1, by descent on the squared hinge loss; both sides weigh the same."""
    weights, speed = np.zeros(inputs.shape[1] + 1), np.zeros(inputs.shape[1] + 1)
    balance = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum()))
    for _ in range(rounds):
        short = np.maximum(0, 1 - sides * (inputs @ weights[:-1] + weights[-1])) * sides * balance
        slope = np.append(short @ inputs, short.sum()) - 1e-4 * weights
        speed = 0.9 * speed + rate * slope
        weights += speed
    return weights


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))


class LanguageModel:
    """A machine for each family against the others, and for each pair of languages within a family."""

    def __init__(self, texts: list[str], labels: list[str]):
        languages = np.array(labels, dtype=object)
        families = np.array([FAMILY_OF.get(code, code) for code in labels], dtype=object)
        self.families = {f: sorted(set(languages[families == f])) for f in sorted(set(families))}
        inputs = np.concatenate([letter_features(b) for _, b in text_blocks(texts)]) if len(texts) else np.zeros((0, SLOTS))
        self.by_family = {f: fit_svm(inputs, np.where(families == f, 1, -1)) for f in self.families if len(self.families) > 1}
        self.by_pair = {}
        for members in self.families.values():
            for a, b in combinations(members, 2):
                either = (languages == a) | (languages == b)
                self.by_pair[a, b] = fit_svm(inputs[either], np.where(languages[either] == a, 1, -1))

    def predict(self, block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and the chance that family and language are right."""
        if not self.families:
            return np.full(len(block), UNDETERMINED, object), np.zeros(len(block))
        inputs = letter_features(block)
        margin = lambda w: inputs @ w[:-1] + w[-1]
        names = list(self.families)
        fit = np.stack([margin(self.by_family[f]) for f in names]) if self.by_family else np.full((1, len(block)), 9.0)
        best = fit.argmax(axis=0)
        language, chance = np.empty(len(block), object), _chance(fit.max(axis=0))
        for i, family in enumerate(names):
            members = self.families[family]
            won, worst = np.zeros((len(members), len(block))), np.full((len(members), len(block)), 9.0)
            for a, b in combinations(members, 2):
                first = margin(self.by_pair[a, b])
                for member, side in ((members.index(a), first), (members.index(b), -first)):
                    won[member] += (side > 0) + 0.01 * np.tanh(side)
                    worst[member] = np.minimum(worst[member], side)
            winner = won.argmax(axis=0)
            here = best == i
            language[here] = np.array(members, dtype=object)[winner[here]]
            chance[here] *= _chance(worst[winner, np.arange(len(block))])[here]
        return language, chance


def _predict(batches, model):
    for batch in batches:
        languages, chances = [np.zeros(0, object)], [np.zeros(0)]
        for _, block in text_blocks(batch["text"]):
            language, chance = model.value.predict(block)
            languages.append(language)
            chances.append(chance)
        known = np.array([isinstance(text, str) and any(map(str.isalpha, text)) for text in batch["text"]], bool)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": np.where(known, np.concatenate(languages), UNDETERMINED),
                            "score": np.where(known, np.concatenate(chances), 0.0)})


def identify_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``lang_pred`` and its score from 0 to 1 for every whole text, by
    what documents in ``labels`` (doc_id, label) teach.

    The language is ``und`` with score 0 for null texts and texts without a
    letter, and for all texts if there are no labels.
    """
    sample, _ = sample_examples(docs, labels, PER_LANGUAGE)
    shared = docs.sparkSession.sparkContext.broadcast(LanguageModel(list(sample["text"]), list(sample["label"])))
    return docs.select("doc_id", "text").mapInPandas(partial(_predict, model=shared), "doc_id long, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents' own labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = docs.filter(~in_fold(4, 2)).select("doc_id", F.col("lang").alias("label"))
    return identify_languages(docs, labels).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")
