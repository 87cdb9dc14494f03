"""Judge URLs by host and path rules, and by a language model of their characters.

Rules decide the URLs that they fit. Those URLs are also the examples from which
two smoothed Markov models of variable order learn how accepted and rejected
URLs are spelled. Every other URL is judged by which model gives it the higher
likelihood per character.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.session import materialise

ALLOW, BLOCK = "allow", "block"
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

MAX_ORDER = 4
#: Bytes that no UTF-8 text has stand before its first byte and after its last one.
START, END = b"\xff", b"\xfe"
#: Up to 2 ** BLOCK_BITS URLs look up their contexts together.
BLOCK_BITS = 10
CALIBRATION_FOLDS = 5
SCORE_STEPS = 200


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null and for URLs without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it, and
    whose path starts the URL's; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _contexts(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each URL and for its end, its row and its context: the
    ``MAX_ORDER`` bytes before it and itself, as the digits of one number."""
    raw = [START * MAX_ORDER + u.encode("utf-8", "replace") + END for u in urls.fillna("")]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    inside = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.flatnonzero(inside >= MAX_ORDER)
    context = np.zeros(len(at), np.int64)
    for back in range(MAX_ORDER + 1):
        context |= data[at - back] << (8 * back)
    return np.repeat(np.arange(len(raw)), lengths)[at], context


def _count(batches):
    for batch in batches:
        row, context = _contexts(batch["url"])
        seen = batch[["block", "rejected", "accepted"]].iloc[row].assign(context=context)
        yield seen.groupby(["block", "context"], as_index=False).sum()


def context_odds(counts: DataFrame) -> DataFrame:
    """context and odds: the log of how much likelier its last byte is after the
    others in accepted URLs than in rejected ones, out of ``counts`` (context,
    rejected, accepted). Each order's estimate is smoothed by the next shorter
    one, and weighs more the more often its context was seen."""
    orders = [materialise(counts)]
    for order in reversed(range(MAX_ORDER)):
        ending = F.col("context").bitwiseAND(F.lit(256 ** (order + 1) - 1)).alias("context")
        orders.insert(0, materialise(orders[0].groupBy(ending).agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted"))))
    # At most 256 contexts differ only in the first or only in the last byte, so no key is crowded.
    before = Window.partitionBy(F.shiftright("context", 8))
    chances = counts.sparkSession.createDataFrame([(0, 1 / 256, 1 / 256)], "ending long, in_rejected double, in_accepted double")
    for order, seen in enumerate(orders):
        both = seen.withColumn("ending", F.col("context").bitwiseAND(F.lit(256**order - 1))).join(chances, "ending")
        chances = both.select(F.col("context").alias("ending"), *[
            ((F.col(label) + 2 * F.col(f"in_{label}")) / (F.sum(label).over(before) + 2)).alias(f"in_{label}") for label in ("rejected", "accepted")])
    return chances.select(F.col("ending").alias("context"), (F.log("in_accepted") - F.log("in_rejected")).alias("odds"))


def _score(urls: pd.DataFrame, odds: pd.DataFrame) -> pd.DataFrame:
    row, context = _contexts(urls["url"])
    odds = odds.sort_values("context")
    each = odds["odds"].to_numpy()[np.searchsorted(odds["context"].to_numpy(), context)]
    score = np.bincount(row, each, len(urls)) / np.bincount(row, minlength=len(urls))
    return urls.drop(columns=["block", "rejected", "accepted"]).assign(score=score)


def score_urls(urls: DataFrame) -> tuple[DataFrame, bool]:
    """``urls`` with the score of each: its log-likelihood per byte under the
    model of the URLs marked ``accepted`` less that under the model of those
    marked ``rejected``; and whether there are URLs of both kinds.

    The contexts of all URLs are counted exactly, in a table that grows with
    them. A block of URLs asks it for each of its contexts once, not for each URL.
    """
    # Numbered by place, so a block is read by one task; kept, so the numbers stay.
    urls = materialise(urls.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)))
    asked = urls.select("block", "url", "rejected", "accepted").mapInPandas(_count, "block long, context long, rejected long, accepted long")
    odds = context_odds(asked.groupBy("context").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")))
    answers = asked.select("block", "context").join(odds, "context")
    kept = ", ".join(f"{name} {kind}" for name, kind in urls.dtypes if name not in ("block", "rejected", "accepted"))
    scored = urls.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_score, f"{kept}, score double")
    kinds = urls.agg(F.max("rejected"), F.max("accepted")).first()
    return materialise(scored), all(kinds)


def calibrate(held_out: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs among ``held_out``
    (score, good), which the model hasn't learned from; 0 if either kind is missing."""
    steps = (held_out.groupBy(F.round(F.greatest(F.lit(-5), F.least(F.lit(5), "score")) * SCORE_STEPS).alias("step"))
             .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).toPandas().sort_values("step"))
    good, bad = steps["good"].sum(), steps["bad"].sum()
    if not good or not bad:
        return 0.0
    # Balanced accuracy of a threshold between each step and the next one that occurs.
    right = (steps["bad"].cumsum() / bad - steps["good"].cumsum() / good).to_numpy()
    places, best = steps["step"].to_numpy(), int(right.argmax())
    return float((places[best] + places[min(best + 1, len(places) - 1)]) / 2 / SCORE_STEPS)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, the rule that fits and the verdict for each page,
    with the model's calibrated score where no rule fits.

    Null URLs and URLs without ``://`` have an empty host and path; the model
    judges them by their text. Where rules accept or reject nothing, there is
    no example of that kind, and the model lets every URL pass.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")]
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    learned = {label: F.coalesce((~held_out & (by_rule == verdict)).cast("long"), F.lit(0)) for label, verdict in (("rejected", BLOCK), ("accepted", ALLOW))}
    scored, both_kinds = score_urls(judged.withColumns(learned))
    examples = scored.filter(held_out & F.col("rule").isNotNull()).select("score", (by_rule == ALLOW).cast("int").alias("good"))
    threshold = calibrate(examples) if both_kinds else float("-inf")
    by_model = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("score") - (threshold if both_kinds else 0.0)).alias("score"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the standing rules and the model."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
