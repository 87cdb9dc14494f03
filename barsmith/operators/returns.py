"""Daily returns of stored series, and how they move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series in a block; two blocks meet in a task.
BLOCK = 256


def daily_returns(closes: DataFrame) -> DataFrame:
    """id, date and the return since the series' latest earlier close, out of ``closes`` (id,
    date, close). Closes not above 0 are left out. A series has one row per trading day."""
    order = Window.partitionBy("id").orderBy("date")
    change = F.col("close") / F.lag("close").over(order) - 1
    return closes.where("close > 0").select("id", "date", change.alias("change")).where("change IS NOT NULL")


def _correlate(min_days: int):
    def compare(batches):
        for batch in batches:
            for pair in batch.itertuples():
                days = np.unique(np.concatenate([np.concatenate([np.asarray(s["days"]) for s in side]) for side in (pair.one, pair.other)]))

                def table(side):
                    held, change = np.zeros((2, len(side), len(days)))
                    for row, series in enumerate(side):
                        at = np.searchsorted(days, series["days"])
                        held[row, at], change[row, at] = 1, series["changes"]
                    return held, change

                (has_a, a), (has_b, b) = table(pair.one), table(pair.other)
                n = has_a @ has_b.T
                sum_a, sum_b = a @ has_b.T, has_a @ b.T
                square_a, square_b = (a**2) @ has_b.T, has_a @ (b**2).T
                with np.errstate(all="ignore"):
                    spread_a, spread_b = square_a - sum_a**2 / n, square_b - sum_b**2 / n
                    value = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
                    # What rounding leaves of a series without any spread.
                    constant = (spread_a <= 1e-13 * square_a) | (spread_b <= 1e-13 * square_b)
                ids = [np.array([s["id"] for s in side], object) for side in (pair.one, pair.other)]
                rows, columns = np.nonzero((n >= min_days) & (ids[0][:, None] != ids[1]))
                left, right = ids[0][rows], ids[1][columns]
                found = pd.DataFrame({"id_1": np.minimum(left, right), "id_2": np.maximum(left, right), "days": n[rows, columns].astype(np.int64),
                                      "correlation": pd.array(np.clip(value, -1, 1)[rows, columns], "Float64")})
                found.loc[constant[rows, columns], "correlation"] = pd.NA
                # Within one block each pair is met twice.
                yield found[left < right] if pair.x == pair.y else found

    return compare


def correlations(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Pearson correlation of every two series over the dates on which both have a return.

    A series is one row of at most as many returns as there are trading days. Blocks of series
    meet in one task each, where sums over common dates are matrix products. So the returns
    never join row by row, and each row out is a pair of series.
    """
    series = returns.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change"))).alias("r"))
    packed = series.select(F.struct("id", F.col("r.day").alias("days"), F.col("r.change").alias("changes")).alias("s"))
    count = max(1, -(-series.count() // BLOCK))
    blocks = packed.groupBy(F.pmod(F.xxhash64("s.id"), F.lit(count)).cast("int").alias("block")).agg(F.collect_list("s").alias("series"))
    one = blocks.select(F.col("block").alias("x"), F.col("series").alias("one"), F.explode(F.sequence("block", F.lit(count - 1))).alias("y"))
    other = blocks.select(F.col("block").alias("y"), F.col("series").alias("other"), F.explode(F.sequence(F.lit(0), "block")).alias("x"))
    return one.join(other, ["x", "y"]).mapInPandas(_correlate(min_days), "id_1 string, id_2 string, days long, correlation double")
