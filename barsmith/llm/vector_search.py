"""Exact search for the vectors with the highest inner product.

Distances to many pivots are computed once per vector. The pivots stand at right angles to
each other, so the distances tell where a vector lies in the space that the pivots span, and
how far outside. For a query and a candidate this bounds their distance from below, and so
their inner product from above. Candidates with the highest bounds are scored first, then only
those whose bound can still reach the results found. Queries and candidates meet in
blocks of fixed size, so memory doesn't grow with either.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from barsmith.session import materialise

PIVOTS = 48
PIVOT_SAMPLE = 2_000
QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 4_096
#: Candidates of a block that are scored before any is ruled out.
SCORED_FIRST = 32


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and its vector with each component x as floor(scale * x). Vectors
    that are null or empty or hold a null or non-finite component are left out."""
    component = F.col("embedding").cast("array<double>")
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
            .select("vec_id", F.transform(component, lambda x: F.floor(x * scale).cast("long")).alias("vector")))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Pivots of length 1 at right angles to each other, in the directions in which a
    sample of ``PIVOT_SAMPLE`` vectors is longest. Any pivots give exact results."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()["vector"]
    if not len(sample):
        return np.zeros((0, width))
    rows = _padded(sample, width).astype(float)
    return np.linalg.eigh(rows.T @ rows)[1].T[::-1][:count]


def _padded(vectors, width: int) -> np.ndarray:
    """Rows of one width; missing components are 0."""
    if all(len(v) == width for v in vectors):
        return np.stack(list(vectors))
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def _with_pivot_distances(batches, pivots: np.ndarray):
    for batch in batches:
        if len(batch):
            rows = _padded(batch["vector"], pivots.shape[1])
            square = (rows.astype(float) ** 2).sum(axis=1)
            far = np.sqrt(np.maximum(square[:, None] + 1 - 2 * (rows @ pivots.T), 0))
            yield batch.assign(vector=list(rows), distances=list(far))


def _located(rows: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Where rows lie in the space of the pivots, by their distances, and last how far outside."""
    square = (rows**2).sum(axis=1)
    along = (square[:, None] + 1 - distances**2) / 2
    return np.column_stack([along, np.sqrt(np.maximum(square - (along**2).sum(axis=1), 0))])


def _blocks(table: DataFrame, rows: int, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``size``, and how many there are."""
    count = max(1, -(-rows // size))
    items = F.collect_list(F.struct("vec_id", "vector", "distances"))
    packed = table.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name)).agg(items.alias("items"))
    return packed.select(name, F.col("items.vec_id").alias(f"{name}_ids"), F.flatten("items.vector").alias(f"{name}_vectors"),
                         F.flatten("items.distances").alias(f"{name}_distances")), count


def best_in_block(query: np.ndarray, own_id: int, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, floor: float) -> tuple:
    """Ids and scores of one query's ``k`` best candidates of a block that reach ``floor``, and
    how many were scored. ``bounds``: no candidate's score is above its own."""
    first = np.argpartition(-bounds, SCORED_FIRST)[:SCORED_FIRST] if len(bounds) > SCORED_FIRST else np.arange(len(bounds))
    scores = np.sort((vectors[first] @ query)[ids[first] != own_id])
    if len(scores) >= k:
        floor = max(floor, scores[-k])
    left = np.flatnonzero((bounds >= floor) & (ids != own_id))
    found = vectors[left] @ query
    best = np.lexsort((ids[left], -found))[:k]
    return ids[left[best]], found[best], len(left)


def _search(batches, k: int):
    floors: dict[int, np.ndarray] = {}  # for each block of queries, scores that k candidates reach
    for batch in batches:
        for pair in batch.itertuples():
            queries, ids = np.asarray(pair.queries_ids), np.asarray(pair.candidates_ids)
            q = np.asarray(pair.queries_vectors).reshape(len(queries), -1)
            x = np.asarray(pair.candidates_vectors).reshape(len(ids), -1)
            at_q = _located(q.astype(float), np.asarray(pair.queries_distances).reshape(len(queries), -1))
            at_x = _located(x.astype(float), np.asarray(pair.candidates_distances).reshape(len(ids), -1))
            lengths = np.linalg.norm(at_q, axis=1)[:, None] * np.linalg.norm(at_x, axis=1)
            # A little more than the exact bound, for rounding.
            bounds = at_q @ at_x.T + 1e-6 * (lengths + 1)
            if lengths.max() < 2**52:  # whole numbers of this size are exact as doubles, and faster
                q, x = q.astype(float), x.astype(float)
            floor = floors.setdefault(pair.queries, np.full(len(queries), -np.inf))
            out = []
            for i, query in enumerate(queries):
                found_ids, found, _ = best_in_block(q[i], query, bounds[i], ids, x, k, floor[i])
                if len(found) == k:
                    floor[i] = max(floor[i], found[-1])
                out.append(pd.DataFrame({"query_id": query, "vec_id": found_ids, "score": found.astype(np.int64)}))
            yield pd.concat(out)


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank from 1, vec_id and score of each query's ``k`` candidates
    with the highest inner product; ties go to the smaller vec_id.

    Both inputs hold vec_id and an integer ``vector`` (``integer_vectors``).
    Candidates with the query's own id take no part; a shorter vector counts as
    filled up with zeros. Of queries that repeat an id one is searched. With no
    query or no candidate the result is empty.
    """
    pivots = choose_pivots(candidates.unionByName(queries))
    if not len(pivots):
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    measure = partial(_with_pivot_distances, pivots=pivots)
    schema = "vec_id long, vector array<long>, distances array<double>"
    queries = materialise(queries.dropDuplicates(["vec_id"]).select("vec_id", "vector").mapInPandas(measure, schema))
    candidates = materialise(candidates.select("vec_id", "vector").mapInPandas(measure, schema))
    left, n_left = _blocks(queries, queries.count(), QUERY_BLOCK, "queries")
    right, n_right = _blocks(candidates, candidates.count(), CANDIDATE_BLOCK, "candidates")
    # Each block is sent to the blocks of the other side, under the pair's own key.
    left = left.withColumn("candidates", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_right - 1).cast("long"))))
    right = right.withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_left - 1).cast("long"))))
    pairs = left.join(right, ["queries", "candidates"]).drop("candidates")
    found = pairs.mapInPandas(partial(_search, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all embeddings, of those whose id is divisible by 50."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_matches(vectors.filter("vec_id % 50 = 0"), vectors)
