"""Jobs on pages and vectors, with small rows that the tests invent."""

import tracemalloc
from collections import Counter
from math import log
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barsmith.llm.approximate_search import Hashes, _send, best_in_area, nearest, usable_vectors
from barsmith.llm.url_filter import CALIBRATION_FOLDS, MAX_ORDER, judge_urls
from barsmith.llm.vector_search import integer_vectors, top_matches
from barsmith.llm.web_archive import payload_digest, read_archives, write_archives
from barsmith.session import fresh_dir


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=8) * (3 if i % 5 else 1)).round(1).tolist()) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(12)] + [(800, None), (801, [1.0, None]), (802, [float("nan")]), (803, [])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_matches(vectors.filter("vec_id % 50 = 0"), vectors).collect()}
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:712]}
    expected = {}
    for q in range(0, 712, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n): (i, -score) for n, (score, i) in enumerate(best, 1)}
    assert found == expected
    assert top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_archives_round_trip(spark):
    pages = [(i, f"http://example.org/{i}", f"<p>{i % 40} é</p>" * (1 + i % 3)) for i in range(300)] + [(300, None, None), (301, "a b", ""), (302, "x", "y" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in read_archives(write_archives(table, fresh_dir(spark, "test-archive"))).collect()}
    last = {}
    for page, _, html in pages:
        last[html or ""] = page
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[page], (html or "").encode()
        first = last[html or ""]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), payload_digest(payload))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if page == first else ("revisit", first))
        assert row["payload"] is None or bytes(row["payload"]) == payload


def test_urls_are_judged_by_the_longest_rule_or_the_model(spark):
    urls = ["https://Example.ORG/es/x", "http://sub.example.org/en/12?q", "http://example.org/en/2", "http://notexample.com/de", "http://a.com/fr/", None, "no scheme", "x://", "http://a.com?/fr/"]
    urls += [f"http://site{i}.com/{'fr' if i % 2 else 'de'}/{'good' if i % 2 else 'spam'}-{i}" for i in range(200)] + ["http://other.net/fr/good-7", "http://other.net/de/spam-8"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert [rows[i]["rule"] for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/fr/", None, None, None, None]
    assert [(rows[i]["host"], rows[i]["path"]) for i in (0, 5, 6, 8)] == [("example.org", "/es/x"), ("", ""), ("", ""), ("a.com", "")]
    assert [rows[i]["verdict"] for i in (0, 1, 2, 209, 210)] == ["block", "block", "allow", "allow", "block"]
    assert judge_urls(pages.filter(F.col("page_id") < 0)).count() == 0


def test_urls_are_scored_by_exact_counts_of_all_their_contexts(spark):
    draw = np.random.default_rng(2)
    word = lambda: "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 30))
    urls = [f"http://{('a.com/fr', 'a.com/de', 'b.net')[i % 3]}/{word()}" for i in range(4500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    learned = {r[0] for r in pages.filter(F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) != 0).select("page_id").collect()}
    spelled = lambda url: [("^" * MAX_ORDER + url + "$")[i : i + MAX_ORDER + 1] for i in range(len(url) + 1)]
    seen = [Counter(), Counter()]
    for i in learned:
        if i % 3 < 2:
            for text in spelled(urls[i]):
                for order in range(MAX_ORDER + 1):
                    seen[i % 3].update([text[-order - 1 :], (text[-order - 1 : -1], "any")])

    def likelihood(url, counts):
        total = 0
        for text in spelled(url):
            chance = 1 / 256
            for order in range(MAX_ORDER + 1):
                chance = (counts[text[-order - 1 :]] + 2 * chance) / (counts[text[-order - 1 : -1], "any"] + 2)
            total += log(chance)
        return total / (len(url) + 1)

    found = {r["page_id"]: r["score"] for r in judge_urls(pages).collect() if r["rule"] is None}
    expected = {i: likelihood(urls[i], seen[0]) - likelihood(urls[i], seen[1]) for i in range(2, 4500, 3)}
    assert found.keys() == expected.keys()
    # The threshold is taken off every score alike.
    offsets = [expected[i] - found[i] for i in found]
    assert max(offsets) - min(offsets) < 1e-9


def test_approximate_search_finds_most_neighbours(spark):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=16) * draw.uniform(0.5, 2)).tolist()) for i in range(1_500)]
    rows += [(1_500 + i, rows[0][1]) for i in range(60)]  # copies of one vector
    odd = [(2_000, None), (2_020, [0.0] * 16), (2_040, [1.0, None]), (2_060, [float("inf")]), (2_080, [])]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    table = np.array([v for _, v in rows])
    found = {}
    for r in nearest(vectors.filter("vec_id % 20 = 0"), vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1_560, 20)) and all(len(f) == 20 for f in found.values())
    hits = 0
    for query, near in found.items():
        scores = table @ table[query]
        assert query not in dict(near) and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in near], [scores[i] for i, _ in near], rtol=1e-12)
        hits += sum(s >= np.sort(np.delete(scores, query))[-20] - 1e-9 for _, s in near)
    assert hits >= 0.9 * 20 * len(found)
    few = vectors.filter("vec_id < 3")
    assert [(r["query_id"], r["rank"]) for r in nearest(few.filter("vec_id = 0"), few).collect()] == [(0, 1), (0, 2)]
    assert nearest(vectors, vectors.limit(0)).count() == 0 == nearest(vectors.limit(0), vectors).count()


def test_memory_of_sent_queries_does_not_grow_with_their_number():
    random = np.random.default_rng(2)
    hashes = Hashes(8, 6.0, random.standard_normal((2, 12, 9)), np.zeros((2, 12)), np.ones((2, 12)), probes=2_048)

    def peak(count):
        batch = pd.DataFrame({"vec_id": np.arange(count), "vector": list(random.standard_normal((count, 8)))})
        tracemalloc.start()
        sent = sum(frame["vec_id"].nunique() for frame in _send([batch], hashes))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sent == 2 * count
        return most

    assert peak(4_096) < 1.5 * peak(1_024)


def test_large_area_finds_the_best_of_visited_buckets():
    random = np.random.default_rng(3)
    rows, queries = random.standard_normal((5_000, 4)), random.standard_normal((1_100, 4))
    buckets = random.integers(0, 8, 5_000)
    visits = [np.sort(random.choice(8, 3, replace=False)) for _ in queries]
    pair = SimpleNamespace(vectors=list(rows), ids=[[i] for i in range(5_000)], candidate_buckets=buckets,
                           query_vectors=list(queries), query_ids=np.arange(10_000, 11_100), query_buckets=visits)
    found = best_in_area(pair, 4, 3).groupby("query_id")["vec_id"].agg(list)
    for i in range(0, 1_100, 50):
        scores = np.where(np.isin(buckets, visits[i]), rows @ queries[i], -np.inf)
        assert found[10_000 + i] == list(np.argsort(-scores)[:3])
