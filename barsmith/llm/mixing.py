"""Mix the sources of a corpus to target shares by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish
time is the number of words its source has sent once the document is sent,
divided by the source's target. Sending documents in order of virtual finish
time until the budget is spent gives every source its share, and any prefix of
the mix has the same proportions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from barsmith.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 2
BUDGET_SHARE = 1.5
WEIGHT_CYCLE = (3, 1, 2)
ROWS_PER_CELL = 5_000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sizes: dict, weights: dict, budget: float, max_repeats: int = MAX_REPEATS) -> dict:
    """Split ``budget`` over the sources by weight. No source gets more than
    ``max_repeats`` times its size; what it can't take goes to the others by
    weight, until none is above its limit."""
    targets, free, left = {}, {s for s, size in sizes.items() if size > 0}, budget
    while free:
        total = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / total > max_repeats * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | targets | {s: left * weights[s] / total for s in free}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return {s: 0.0 for s in sizes} | targets


def cyclic_weights(sources: list, cycle: tuple = WEIGHT_CYCLE) -> dict:
    """Weights for sources in code point order, null last, repeating ``cycle``."""
    ordered = sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s])
    ordered += [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weights: Callable[[list], dict] = cyclic_weights, budget_share: float = BUDGET_SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The id of every document with its shuffled ``place``, its ``size`` in
    words, its ``source_size`` and ``target``, and ``taken``: the words of it that the mix holds, which is its
    size times the number of its copies, up to ``max_repeats``.

    ``weights`` maps the list of sources to a weight each. The sources form a
    small dimension, which the driver reads. A null source is a source of its
    own; documents without words are never taken; rows that are equal may take
    each other's place. The shuffle depends on ``seed`` and the row only, so
    reruns agree. Other columns of ``docs`` don't matter.
    """
    queue = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place(seed).alias("place"))
    queue = materialise(queue)
    totals = queue.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["n"] for r in totals}
    targets = share_budget(sizes, weights(list(sizes)), budget_share * sum(sizes.values()), max_repeats)
    cells = max(1, sum(r["rows"] for r in totals) // ROWS_PER_CELL)

    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    queue = queue.join(F.broadcast(plan), queue["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    # A queue is cut into cells along its shuffled order. The words before a
    # cell come from the cells' sums, so that no task sorts a whole source.
    queue = queue.withColumn("cell", F.floor((F.col("place") / 2.0**64 + 0.5) * cells))
    sums = queue.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    before = sums.select(
        F.col("source").alias("s"), F.col("cell").alias("c"),
        (F.sum("words").over(W.partitionBy("source").orderBy("cell")) - F.col("words")).alias("before"))
    in_cell = W.partitionBy("source", "cell").orderBy("place", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    queue = (queue.withColumn("sent", F.sum("size").over(in_cell))
             .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
             .withColumn("sent", F.col("sent") + F.col("before"))
             .select("doc_id", "source", "size", "source_size", "target", "place", "sent"))

    # Copy k of a document is sent when its source has gone through its queue k times before.
    finish = [(F.col("sent") + k * F.col("source_size")) / F.col("target") for k in range(max_repeats)]
    queue = materialise(queue.withColumn("finish", F.when(F.col("target") > 0, F.array(*finish))))
    last = _last_copy(queue, sum(targets.values()), cells)
    copies = F.size(F.filter("finish", lambda t: _not_after(t, F.col("place"), F.col("doc_id"), last)))
    taken = F.when(F.col("finish").isNull(), 0).otherwise(F.col("size") * copies).cast("long")
    return queue.select("doc_id", "place", "size", "source_size", "target", taken.alias("taken"))


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.length("text"))


def _not_after(t: Column, place: Column, doc_id: Column, last: tuple) -> Column:
    end, end_place, end_doc = map(F.lit, last)
    return (t < end) | ((t == end) & ((place < end_place) | ((place == end_place) & (doc_id <= end_doc))))


def _last_copy(queue: DataFrame, budget: float, cells: int) -> tuple:
    """Finish time, place and id of the last copy that still fits ``budget``
    when all copies stand in order of finish time. The order is cut into spans
    of time, of which only the one that holds the end is sorted."""
    copies = (queue.filter("size > 0").select(F.explode("finish").alias("t"), "place", "doc_id", "size")
              .withColumn("span", F.floor(F.col("t") * cells)))
    spans = copies.groupBy("span").agg(F.sum("size").alias("words"))
    running = spans.select("span", "words", F.sum("words").over(W.orderBy("span")).alias("total"))
    end = running.filter(F.col("total") > budget + 0.5).orderBy("span").first()
    if end is None:
        return float("inf"), 0, 0
    room = budget - (end["total"] - end["words"]) + 0.5
    fits = (copies.filter(F.col("span") == end["span"])
            .select("t", "place", "doc_id", F.sum("size").over(W.orderBy("t", "place", "doc_id")).alias("total"))
            .filter(F.col("total") <= room).orderBy(F.desc("total")).first())
    if fits is None:
        return end["span"] / cells, -(2**63), -(2**63)
    return fits["t"], fits["place"], fits["doc_id"]


def mixed_texts(docs: DataFrame, mix: DataFrame, seed: int = 17) -> DataFrame:
    """The documents that a mix takes, whole, with all their columns and the
    number of ``copies`` that the mix holds; of rows that repeat doc_id and
    length each gets the largest number. A column ``copies`` of the documents is replaced."""
    copies = F.max(F.expr("taken div size")).alias("copies")
    mix = mix.filter("taken > 0").groupBy("doc_id", "place", "size").agg(copies)
    rows = docs.select(F.struct("*").alias("row"), _place(seed).alias("place"), word_count(F.col("text")).alias("size"))
    same = (rows["place"] == mix["place"]) & (rows["size"] == mix["size"]) & rows["row.doc_id"].eqNullSafe(mix["doc_id"])
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() != "copies"]
    return rows.join(mix, same).select(*kept, "copies")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 1.5 times the corpus."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
