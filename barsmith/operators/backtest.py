"""Backtests of moving-average crossovers over many series at once.

A series is held while the mean of its latest ``fast`` closes exceeds that of its latest
``slow`` closes. Long series are cut into blocks of bars, each with as many bars before it
as the longest mean needs, so the bars of one busy series spread over many tasks. A block
gives its gain, its highest and lowest equity and its deepest drawdown, and these are
enough to put a series together again.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators import bars as bar_ops

FAST, SLOW = (30, 60, 120), (240, 480, 1200)
#: Bars in a block, without those copied from the block before.
BLOCK = 20_000
#: By how much, relatively, one mean must exceed the other: more than rounding can.
MARGIN = 1e-9


def cut_into_blocks(closes: DataFrame, before: int, size: int = BLOCK) -> DataFrame:
    """``closes`` (id, datetime, close) with each bar's position ``seq`` in its series and
    its ``block``; the last ``before`` bars of each block are in the next one too."""
    placed = bar_ops.sequence_bars(closes, ("id",))
    block = F.floor((F.col("seq") - 1) / size)
    ends = (F.col("seq") - 1) % size >= size - before
    return placed.withColumn("block", F.explode(F.when(ends, F.array(block, block + 1)).otherwise(F.array(block))))


def crossover(closes: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW, size: int = BLOCK) -> DataFrame:
    """The result of each pair of window lengths on each series of ``closes`` (id, datetime, close).

    Closes that are null or not above 0 are left out. A position that the means call for
    at one bar earns the change to the next. Series with no bar after their first ``slow``
    ones have no row for that pair. ``size`` must exceed the longest window.
    """
    pairs = list(product(fast, slow))
    usable = closes.select("id", "datetime", "close").where("close > 0")
    blocks = cut_into_blocks(usable, max(slow) + 1, size)
    order = Window.partitionBy("id", "block").orderBy("seq")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    summed = blocks.repartition("id", "block").withColumns({"total": F.sum("close").over(running), "last": F.lag("close").over(order)})

    def mean(bars: int):
        """Of the latest closes before this one."""
        return (F.lag("total").over(order) - F.coalesce(F.lag("total", bars + 1).over(order), F.lit(0.0))) / bars

    means = summed.withColumns({f"mean_{n}": mean(n) for n in (*fast, *slow)})
    held = means.withColumns({f"held_{f}_{s}": (F.col("seq") > s) & (F.col(f"mean_{f}") > F.col(f"mean_{s}") * (1 + MARGIN)) for f, s in pairs})
    opened = held.withColumns({f"opened_{f}_{s}": F.col(f"held_{f}_{s}") & ~F.coalesce(F.lag(f"held_{f}_{s}").over(order), F.lit(False)) for f, s in pairs})
    # Bars copied from the block before have served their purpose.
    own = opened.where(F.col("seq") > F.col("block") * size)
    gain = {f"equity_{f}_{s}": F.product(F.when(F.col(f"held_{f}_{s}"), F.col("close") / F.col("last")).otherwise(1.0)).over(running) for f, s in pairs}
    equity = own.withColumns(gain)
    peaks = equity.withColumns({f"peak_{f}_{s}": F.greatest(F.lit(1.0), F.max(f"equity_{f}_{s}").over(running)) for f, s in pairs})
    results = [F.struct(
        F.lit(f).alias("fast"), F.lit(s).alias("slow"), F.sum(F.col(f"opened_{f}_{s}").cast("long")).alias("trades"),
        F.max_by(f"equity_{f}_{s}", "seq").alias("gain"), F.max(f"peak_{f}_{s}").alias("high"), F.min(f"equity_{f}_{s}").alias("low"),
        F.max(1 - F.col(f"equity_{f}_{s}") / F.col(f"peak_{f}_{s}")).alias("drawdown")) for f, s in pairs]
    each = peaks.groupBy("id", "block").agg(F.max("seq").alias("bars"), F.array(*results).alias("results"))
    return _join_blocks(each.select("id", "block", "bars", F.inline("results")))


def _join_blocks(blocks: DataFrame) -> DataFrame:
    """One row per series and pair out of one per block, each of which starts with an equity of 1."""
    earlier = Window.partitionBy("id", "fast", "slow").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = blocks.withColumn("start", F.coalesce(F.product("gain").over(earlier), F.lit(1.0)))
    peaked = started.withColumn("peak", F.coalesce(F.max(F.col("start") * F.col("high")).over(earlier), F.lit(1.0)))
    deepest = F.greatest("drawdown", 1 - F.col("start") * F.col("low") / F.col("peak"))
    return peaked.groupBy("id", "fast", "slow").agg(
        F.max("bars").alias("bars"), F.sum("trades").alias("trades"), F.max_by(F.col("start") * F.col("gain"), "block").alias("equity"),
        F.max(deepest).alias("max_drawdown")).where("bars > slow")
