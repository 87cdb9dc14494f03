"""Typed scans of the landed feed extracts.

Each extract is one parquet dataset named after its table under a root
folder. Reads always declare the schema and select only the columns a job
uses, so parquet column pruning and predicate pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes, times


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(table_path(root, name))


def read_universe(universe: DataFrame) -> DataFrame:
    """Wanted stock codes: trimmed, distinct, split into symbol and exchange.

    Codes keep their case; codes without any bars are still listed.
    """
    code = codes.universe_code("code")
    return (universe.select(code.alias("code")).distinct()
            .select("code",
                    codes.code_symbol("code").alias("symbol"),
                    F.coalesce(codes.code_suffix("code"), F.lit("")).alias("exchange")))


def wanted_stocks(universe: DataFrame) -> DataFrame:
    """Wanted stocks in feed A's code form (``600000.XSHG``), one row each."""
    return (universe.select(codes.translate_code("code", codes.FEED_A_SUFFIX).alias("order_book_id"))
            .distinct())


def read_feed(feed_a: DataFrame, requests: DataFrame, sdate: str, edate: str) -> DataFrame:
    """Feed A bars of the requested codes on days ``sdate..edate`` (inclusive).

    ``requests`` holds ``order_book_id`` in feed A form. The day range becomes a
    pushed-down timestamp range on the scan; the request list is a semi join, so
    codes without bars give no rows and no error.
    """
    lo = F.lit(sdate).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(edate).cast("date"), 1).cast("timestamp_ntz")
    sliced = feed_a.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))
    return sliced.join(F.broadcast(requests.select("order_book_id").distinct()),
                       "order_book_id", "left_semi")


# Columns of a bar CSV, selected by header name whatever their order in the file.
CSV_BAR_COLUMNS = ["symbol", "datetime", "open_price", "high_price", "low_price",
                   "close_price", "volume", "turnover", "open_interest"]


def import_csv_bars(spark: SparkSession, path: str, exchange: str = "LOCAL",
                    interval: str = "1m") -> DataFrame:
    """Load a bar CSV into the common bar schema without shifting time.

    The schema is declared in the order of the file's own header, so the column
    order of the file does not matter: prices and volumes are numbers, all else
    is text. Empty fields become NULL.
    """
    header = spark.read.option("header", True).csv(path).columns
    numbers = set(CSV_BAR_COLUMNS) - {"symbol", "datetime"}
    declared = ", ".join(f"`{c}` {'double' if c in numbers else 'string'}" for c in header)
    raw = (spark.read.schema(declared).option("header", True).option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path))
    missing = [c for c in CSV_BAR_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"bar CSV lacks columns {missing}")

    return raw.select(
        F.col("symbol").alias("symbol"),
        F.lit(exchange).alias("exchange"),
        times.parse_wall_time("datetime").alias("datetime"),
        F.lit(interval).alias("interval"),
        "volume",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "turnover",
        "open_interest",
    )
