"""Turn raw documents into a training corpus.

Each stage works on all that the one before kept. Its result is written to the
shared folder and read again, so a lost executor never sets back more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import quality, toxicity
from barsmith.llm.decontamination import drop_contaminated
from barsmith.llm.mixing import mix_sources, mixed_texts
from barsmith.llm.near_duplicates import drop_copies
from barsmith.llm.toxicity import learned_labels
from barsmith.session import fresh_dir, remove_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network accepts."""
    score = quality.quality_scorer(docs, learned_labels(spark, folder, "quality"))
    return docs.filter(score(F.col("text")) >= quality.THRESHOLD)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxic spans, if any, don't make them toxic."""
    score = toxicity.toxicity_scorer(docs, learned_labels(spark, folder, "toxic"))
    return docs.filter(score(F.col("text"))["score"] < toxicity.THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the mix of all sources, with how many copies it holds of each."""
    return mixed_texts(docs, mix_sources(docs))


STAGES = [
    ("quality", keep_quality),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take all documents in ``folder`` through every stage."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
        if number > 1:
            remove_dir(spark, f"{place}/{number - 1}")
    return docs
