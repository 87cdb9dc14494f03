"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import fresh_dir, materialise, remove_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and component for every node of ``links`` (a, b); the component is its smallest node.

    In each round every node joins the neighbour of lowest rank, and links are
    then drawn between what is left. Ranks are random and new in every round, so
    the number of rounds grows with the logarithm of the longest chain. All
    tables stay distributed.
    """
    spark = links.sparkSession
    folder, written = fresh_dir(spark, "components"), 0

    def stored(table: DataFrame) -> DataFrame:
        # Written and read again, a table has its true size. A checkpoint keeps the
        # estimate, which is a product over all joins before and soon takes long to compute.
        nonlocal written
        written += 1
        table.write.parquet(f"{folder}/{written}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{written}")

    links = stored(links.filter("a <> b").select("a", "b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c), F.col(c))
        moves = stored(both.groupBy("a").agg(F.min(rank("b")).alias("least"))
                       .filter(F.col("least") < rank("a")).select(F.col("a").alias("was"), F.col("least.b").alias("now")))
        nodes = stored(nodes.join(moves, nodes["root"] == moves["was"], "left")
                       .select("node", F.coalesce("now", "root").alias("root")))
        for end in ("a", "b"):
            links = (links.join(moves, links[end] == moves["was"], "left")
                     .withColumn(end, F.coalesce("now", end)).select("a", "b"))
        links = stored(links.filter("a <> b").distinct())
    least = nodes.groupBy("root").agg(F.min("node").alias("component"))
    found = materialise(nodes.join(least, "root").select("node", "component"))
    remove_dir(spark, folder)
    return found
