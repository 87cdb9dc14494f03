"""Approximate search for the vectors with the highest inner product, by hashing.

Each table projects vectors on random normal (2-stable) directions and cuts every
projection into cells as wide as nearly the whole range, one edge in its middle. The cells
of all directions together name a bucket. A query visits its own bucket and others
in the order in which they probably hold neighbours, as a neighbour may lie beyond any
edge. What all tables find is ranked by exact inner products.

How many buckets to visit is measured: some queries are compared with all vectors, and
the number is taken that finds ``RECALL`` of their neighbours. Vectors get one more
component that makes all norms equal, so the nearest are those of highest product.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from barsmith.session import bounded_broadcast, materialise

TABLES = 8
#: Vectors in a bucket on average, and buckets (a power of 2) that are searched as one area.
BUCKET, AREA_BITS = 16, 10
#: Candidates and queries of an area that are sent to a task together. A query is sent once
#: for each area that it visits, so large areas save most of the copies.
CANDIDATES, QUERIES = 16_384, 4_096
#: What a task holds at a time: scores of so many candidates and queries, and so many visits.
ROWS_AT_ONCE, QUERIES_AT_ONCE, VISITS_AT_ONCE = 4_096, 1_024, 1 << 20
#: Queries compared with all vectors to measure recall, the recall to reach, and the most
#: buckets to visit for it. The bounds of projections come from ``SAMPLE`` vectors.
TRIALS, RECALL, MOST_PROBES, SAMPLE = 96, 0.95, 4_096, 4_096
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (its components as doubles) of the rows of ``vectors`` (vec_id, embedding)
    whose embedding isn't null or zero and holds no null or non-finite component."""
    component = F.col("embedding").cast("array<double>")
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(component, lambda x: x != 0)
    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", component.alias("vector"))


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of one width; missing components are 0."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


@dataclass(frozen=True)
class Hashes:
    """The directions of all tables, the middle and spread of projections on each, and how
    a neighbour's projection depends on the query's: ``pull`` times it, give or take ``noise``."""

    width: int
    norm: float
    directions: np.ndarray  # tables x bits x (width + 1)
    middle: np.ndarray
    spread: np.ndarray
    pull: float = 0.5
    noise: float = 1.0
    probes: int = 1

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Projections of rows as tables x rows x bits, in units of their spread from the middle."""
        rest = np.sqrt(np.maximum(self.norm**2 - (rows**2).sum(axis=1), 0))
        full = np.concatenate([rows, rest[:, None]], axis=1)
        return (np.einsum("nd,tbd->tnb", full, self.directions, optimize=True) - self.middle[:, None]) / self.spread[:, None]

    def buckets(self, projected: np.ndarray) -> np.ndarray:
        """The bucket of each row: one bit for each direction, whether it is beyond the middle."""
        return (projected >= 0) @ (1 << np.arange(projected.shape[-1]))

    def visits(self, projected: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` buckets of one table that most probably hold a neighbour of each row, best first."""
        # By how much less probable the far side of each middle is; the logistic curve stands for the normal one.
        costs = np.abs(projected) * self.pull / self.noise * 1.7
        least, flips = np.zeros((len(costs), 1)), np.zeros((len(costs), 1), np.int64)
        for bit in range(costs.shape[1]):
            least = np.concatenate([least, least + costs[:, bit : bit + 1]], axis=1)
            flips = np.concatenate([flips, flips | 1 << bit], axis=1)
            order = np.argsort(least, axis=1, kind="stable")[:, :probes]
            least, flips = np.take_along_axis(least, order, 1), np.take_along_axis(flips, order, 1)
        return self.buckets(projected)[:, None] ^ flips


def _nearest_of_batch(batches, trials: np.ndarray, k: int):
    """Each trial query's ``k`` best vectors of a batch; the query itself and its copies don't count."""
    for batch in batches:
        if len(batch):
            rows = _matrix(batch["vector"], trials.shape[1])
            scores = trials @ rows.T
            same = np.abs(scores - (trials**2).sum(axis=1)[:, None]) < 1e-9
            for i in np.argwhere(same):
                if np.array_equal(trials[i[0]], rows[i[1]]):
                    scores[tuple(i)] = -np.inf
            best = np.argsort(-scores, axis=1)[:, :k]
            trial = np.repeat(np.arange(len(trials)), best.shape[1])
            found = pd.DataFrame({"trial": trial, "score": np.take_along_axis(scores, best, 1).ravel(), "vector": list(rows[best.ravel()])})
            yield found[np.isfinite(found["score"])]


def fit_hashes(queries: DataFrame, candidates: DataFrame, count: int, k: int, seed: int = 11) -> Hashes:
    """Hashes for ``count`` candidates (vector), with as many probes as ``RECALL`` takes."""
    sizes = candidates.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    width, norm = sizes[0], float(np.sqrt(sizes[1]))
    bits = max(1, round(np.log2(max(count / BUCKET, 2))))
    random = np.random.default_rng(seed)
    directions = random.standard_normal((TABLES, bits, width + 1))
    plain = Hashes(width, norm, directions, np.zeros((TABLES, bits)), np.ones((TABLES, bits)))
    drawn = lambda table, rows: _matrix(table.orderBy(F.xxhash64("vector"), "vector").select("vector").limit(rows).toPandas()["vector"], width)
    projected = plain.project(drawn(candidates, SAMPLE))
    hashes = replace(plain, middle=np.median(projected, axis=1), spread=projected.std(axis=1) + 1e-9)

    trials = drawn(queries.select("vector").distinct(), TRIALS)
    near = candidates.select("vector").mapInPandas(partial(_nearest_of_batch, trials=trials, k=k), "trial int, score double, vector array<double>")
    rank = F.row_number().over(W.partitionBy("trial").orderBy(F.desc("score")))
    near = near.withColumn("rank", rank).filter(F.col("rank") <= k).select("trial", "vector").toPandas()
    if near.empty:
        return hashes
    of_query, of_near = hashes.project(trials), hashes.project(_matrix(near["vector"], width))
    own = of_query[:, near["trial"]]
    pull = float(np.clip((own * of_near).sum() / (own**2).sum(), 0.05, 1))
    hashes = replace(hashes, pull=pull, noise=float(max((of_near - pull * own).std(), 0.05)))
    turn = np.full(len(near), MOST_PROBES)
    for table in range(TABLES):
        visited = hashes.visits(of_query[table], MOST_PROBES)[near["trial"]]
        hit = visited == hashes.buckets(of_near[table])[:, None]
        turn = np.minimum(turn, np.where(hit.any(axis=1), hit.argmax(axis=1), MOST_PROBES))
    return replace(hashes, probes=int(min(np.quantile(turn, RECALL, method="higher") + 1, MOST_PROBES)))


def _place(batches, hashes: Hashes):
    """Each candidate once for each table, with its area and its bucket there."""
    for batch in batches:
        if len(batch):
            buckets = hashes.buckets(hashes.project(_matrix(batch["vector"], hashes.width)))
            for table, bucket in enumerate(buckets):
                yield batch.assign(table=table, area=bucket >> AREA_BITS, bucket=bucket & ((1 << AREA_BITS) - 1))


def _send(batches, hashes: Hashes):
    """Each query once for each area that it visits, with its buckets there."""
    step = max(1, VISITS_AT_ONCE // hashes.probes)
    for whole in batches:
        for start in range(0, len(whole), step):
            batch = whole.iloc[start : start + step]
            for table, projected in enumerate(hashes.project(_matrix(batch["vector"], hashes.width))):
                visits = np.sort(hashes.visits(projected, hashes.probes), axis=1)
                query, areas = np.repeat(np.arange(len(batch)), visits.shape[1]), visits.ravel() >> AREA_BITS
                first = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(areas, prepend=-1) != 0))
                buckets = np.split(visits.ravel() & ((1 << AREA_BITS) - 1), first[1:])
                yield batch.iloc[query[first]].assign(table=table, area=areas[first], buckets=buckets)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def best_in_area(pair, width: int, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of an area for each query, out of the buckets that it visits."""
    # Rows of a bucket lie side by side, so that it meets its visitors in one product.
    buckets = np.asarray(pair.candidate_buckets)
    order = np.argsort(buckets, kind="stable")
    rows, buckets, queries = _matrix(pair.vectors, width)[order], buckets[order], _matrix(pair.query_vectors, width)
    found = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some, visits = queries[first : first + QUERIES_AT_ONCE], pair.query_buckets[first : first + QUERIES_AT_ONCE]
        visitor = np.repeat(np.arange(len(some)), [len(b) for b in visits])
        visitors = pd.Series(visitor).groupby(np.concatenate(visits)).indices
        for start in range(0, len(rows), ROWS_AT_ONCE):
            block = rows[start : start + ROWS_AT_ONCE]
            scores = np.full((len(some), len(block)), -np.inf)
            held, edges = np.unique(buckets[start : start + ROWS_AT_ONCE], return_index=True)
            for bucket, low, high in zip(held, edges, [*edges[1:], len(block)]):
                if bucket in visitors:
                    who = visitor[visitors[bucket]]
                    scores[who, low:high] = some[who] @ block[low:high].T
            # One more than asked, as the query itself may be among them; copies have one row.
            best = np.argpartition(-scores, min(k, len(block) - 1), axis=1)[:, : k + 1]
            query, row = np.repeat(np.arange(len(some)), best.shape[1]), best.ravel()
            seen = np.isfinite(scores[query, row])
            query, row = query[seen], row[seen]
            # A sum over each row on its own, so that a pair has the same score in every task.
            found.append(pd.DataFrame({"query_id": np.asarray(pair.query_ids)[first + query], "vec_id": [pair.ids[i] for i in order[start + row]],
                                       "score": (some[query] * block[row]).sum(axis=1)}))
    found = pd.concat(found).explode("vec_id").astype({"vec_id": "int64"})
    return _best(found[found["query_id"] != found["vec_id"]], k)


def _search(batches, width: int, k: int, at_once: int = 500_000):
    """Results of all areas in a task, those of one query put together."""
    found, rows = [], 0
    for batch in batches:
        for pair in batch.itertuples():
            found.append(best_in_area(pair, width, k))
            rows += len(found[-1])
            if rows > at_once:
                yield _best(pd.concat(found), k)
                found, rows = [], 0
    if found:
        yield _best(pd.concat(found), k)


def visit_buckets(queries: DataFrame, candidates: DataFrame, hashes: Hashes, k: int) -> DataFrame:
    """query_id, vec_id and score of the best candidates in the buckets that each query visits."""
    vector = "vector array<double>"
    placed = candidates.mapInPandas(partial(_place, hashes=hashes), f"ids array<long>, {vector}, table int, area long, bucket int")
    asking = queries.count()
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-asking // QUERIES))))
    sent = queries.repartition(max(1, -(-asking // QUERIES_AT_ONCE)), "vec_id").mapInPandas(partial(_send, hashes=hashes), f"vec_id long, {vector}, table int, area long, buckets array<int>")
    # A crowded area is dealt to several blocks, and its queries go to each of them.
    crowds = placed.groupBy("table", "area").agg(F.ceil(F.count("*") / CANDIDATES).alias("blocks"))
    crowds = bounded_broadcast(crowds)
    keys = ["table", "area", "block"]
    held = (placed.join(crowds, keys[:2]).withColumn("block", F.pmod(F.xxhash64("ids"), "blocks"))
            .groupBy(*keys).agg(F.collect_list(F.struct("ids", "vector", "bucket")).alias("c"))
            .select(*keys, F.col("c.ids").alias("ids"), F.col("c.vector").alias("vectors"), F.col("c.bucket").alias("candidate_buckets")))
    asked = (sent.join(crowds, keys[:2]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy(*keys, deal.alias("deal")).agg(F.collect_list(F.struct("vec_id", "vector", "buckets")).alias("q"))
             .select(*keys, F.col("q.vec_id").alias("query_ids"), F.col("q.vector").alias("query_vectors"), F.col("q.buckets").alias("query_buckets")))
    found = held.join(asked, keys).mapInPandas(partial(_search, width=hashes.width, k=k), FOUND)
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the ``k`` vectors found with the highest
    inner product for each query; ties go to the smaller vec_id.

    Both inputs come from ``usable_vectors``. Vectors with the query's own id take no part;
    a shorter vector counts as filled up with zeros. A query that finds fewer than ``k``
    visits more buckets, in the end all. Of queries that repeat an id one is searched. With
    no query or no vector the result is empty.
    """
    # Copies of a vector have one row. Only the first k + 1 of their ids can be in a result.
    place = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    ids = vectors.select("vec_id", "vector").distinct().withColumn("place", place).filter(F.col("place") <= k + 1)
    candidates = materialise(ids.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select("ids", "vector"))
    left = materialise(queries.select("vec_id", "vector").dropDuplicates(["vec_id"]))
    results = vectors.sparkSession.createDataFrame([], FOUND)
    count, reach = candidates.count(), candidates.agg(F.sum(F.size("ids"))).first()[0]
    if not count or left.isEmpty():
        return results.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    hashes = fit_hashes(left, candidates, count, k)
    buckets = 1 << hashes.directions.shape[1]
    while True:
        found = materialise(visit_buckets(left, candidates, hashes, k))
        if hashes.probes >= buckets:
            results = results.union(found)
            break
        # The query itself may be among the vectors.
        served = found.groupBy("query_id").count().filter(F.col("count") >= min(k, reach - 1))
        results = results.union(found.join(served, "query_id", "left_semi"))
        left = materialise(left.join(served, left["vec_id"] == served["query_id"], "left_anti"))
        if left.isEmpty():
            break
        hashes = replace(hashes, probes=min(hashes.probes * 8, buckets))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found, among all embeddings, for those whose id is divisible by 20."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors.filter("vec_id % 20 = 0"), vectors)
