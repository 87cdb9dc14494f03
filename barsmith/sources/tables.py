"""Stored tables and the writes that maintain them.

Bar tables are managed parquet tables partitioned by ``interval``, ``month``
(yyyyMM of the bar) and ``bucket`` (a hash of the series). An append touches
the partitions of the new month; restating or deleting a series touches its
bucket. Parquet has no row-level DELETE or MERGE, so every change is one
partition rewrite:

1. the touched partitions are those of the new rows plus those holding series
   to drop; the stored rows of those partitions are read, and no others, by
   literal filters on the partition columns;
2. survivors (minus dropped series, minus keys being replaced) and new rows are
   staged as a table in the shared folder, which cuts the lineage so a lost
   executor never recomputes against a half-written table;
3. the staged rows overwrite exactly the partitions they populate (dynamic
   partition overwrite), and partitions left empty are dropped with
   ``ALTER TABLE ... DROP PARTITION``.

A single writer is assumed; the rewrite is not atomic across partitions.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.session import materialise, shared_dir

log = logging.getLogger(__name__)

DATABASE = "barsmith"
BAR_PARTITIONS = ["interval", "month", "bucket"]
# Series buckets of a stored table. Restating or deleting one series rewrites
# every month of its bucket, so a large table wants many buckets: choose the
# count at creation so that one month-bucket partition holds roughly 0.5-2 GB.
DEFAULT_BUCKETS = 8
BUCKETS_PROPERTY = "barsmith.buckets"
SERIES_KEY = ["symbol", "exchange", "interval"]


def ensure_database(spark: SparkSession, database: str = DATABASE) -> str:
    """Create the table database inside the shared folder if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/{database}.db'")
    return database


def new_table_name(spark: SparkSession, label: str, database: str = DATABASE) -> str:
    """A fresh table name for one run."""
    ensure_database(spark, database)
    return f"{database}.{label}_{uuid.uuid4().hex[:10]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partitions: list[str] | None = None, buckets: int | None = None) -> None:
    """Create a typed parquet table if absent; an existing one is left untouched.

    A table partitioned by ``bucket`` records its bucket count as a table
    property, which every later write and scan reads, so rows of one series
    always land in, and are looked up in, the same bucket.
    """
    part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    props = ""
    if partitions and "bucket" in partitions:
        props = f" TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(buckets or DEFAULT_BUCKETS)}')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{part}{props}")


def table_buckets(spark: SparkSession, name: str) -> int:
    """The bucket count a table was created with (the default for tables without one)."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return int(props.get(BUCKETS_PROPERTY, DEFAULT_BUCKETS))


BARS_TABLE = T.StructType(schemas.BARS.fields + [T.StructField("month", T.IntegerType()),
                                                 T.StructField("bucket", T.IntegerType())])
LAYOUT_COLUMNS = [T.StructField("month", T.IntegerType()), T.StructField("bucket", T.IntegerType())]


def create_bars_table(spark: SparkSession, name: str, buckets: int | None = None) -> None:
    create_table(spark, name, BARS_TABLE, BAR_PARTITIONS, buckets)


def create_series_table(spark: SparkSession, name: str, schema: T.StructType,
                        partitions: list[str], buckets: int | None = None) -> None:
    """A table of any per-series time rows, laid out like the bar table."""
    create_table(spark, name, T.StructType(schema.fields + LAYOUT_COLUMNS), partitions, buckets)


def layout(rows: DataFrame, series_key: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows with their ``month`` (of ``datetime``) and ``bucket`` (hash of the series)."""
    return rows.withColumns({
        "month": (F.year("datetime") * 100 + F.month("datetime")).cast("int"),
        "bucket": F.pmod(F.xxhash64(*[F.col(c) for c in series_key if c != "interval"]),
                         F.lit(buckets)).cast("int"),
    })


def bars_layout(bars: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bars in the common column order with their partition columns added."""
    return layout(bars.select(*schemas.BAR_COLUMNS), SERIES_KEY, buckets)


def _ordered(rows: DataFrame, parts: list[str]) -> DataFrame:
    """Rows gathered by partition and sorted inside each write task by partition, then series and time.

    Each partition comes from one write task, or a few if it is large. Otherwise every task would
    write a file to every partition, and the number of files would grow with the rows.

    The writer sorts by partition columns anyway; extending the order makes
    each file's row groups cover narrow symbol and time ranges, so their
    statistics let pushed filters skip most of a partition.
    """
    order = [c for c in (*parts, "symbol", "exchange", "datetime") if c in rows.columns]
    return rows.hint("rebalance", *parts).sortWithinPartitions(*order)


def append_bars(spark: SparkSession, name: str, bars: DataFrame) -> None:
    """Append bars to a bar table, laid out into its partitions (no key check)."""
    rows = bars_layout(bars, table_buckets(spark, name)).select(*spark.table(name).columns)
    _ordered(rows, _partition_columns(spark, name)).write.insertInto(name)


def append_rows_laid_out(spark: SparkSession, name: str, rows: DataFrame,
                         series_key: list[str] = SERIES_KEY) -> None:
    """Append per-series rows to a partitioned table as new files (no key check)."""
    laid = layout(rows, series_key, table_buckets(spark, name)).select(*spark.table(name).columns)
    _ordered(laid, _partition_columns(spark, name)).write.insertInto(name)


def read_bars(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*schemas.BAR_COLUMNS)


def _month_key(day: str) -> int:
    """yyyyMM of an ISO date text."""
    return int(day[0:4]) * 100 + int(day[5:7])


def scan_bars(spark: SparkSession, name: str, interval: str | None = None, sdate: str | None = None,
              edate: str | None = None, series: DataFrame | None = None) -> DataFrame:
    """Stored bars of one interval, a closed range of whole days and optional
    series (symbol, exchange), reading only the partitions that can hold them.

    The interval and the months of the day range become literal filters on
    the partition columns, so partitions are pruned when the scan is planned;
    the datetime bounds reach the parquet reader as pushed filters. Requested
    series are matched on their ``bucket`` as well, which prunes the other
    buckets; the series list is one row per stock, so it is broadcast.
    """
    t = spark.table(name)
    if interval is not None:
        t = t.where(F.col("interval") == interval)
    if sdate is not None:
        t = t.where((F.col("month") >= _month_key(sdate))
                    & (F.col("datetime") >= F.lit(sdate).cast("date").cast("timestamp_ntz")))
    if edate is not None:
        t = t.where((F.col("month") <= _month_key(edate))
                    & (F.col("datetime") < F.date_add(F.lit(edate).cast("date"), 1).cast("timestamp_ntz")))
    if series is not None:
        wanted = layout(series.select("symbol", "exchange").distinct()
                        .withColumn("datetime", F.lit(None).cast("timestamp_ntz")), ["symbol", "exchange"],
                        table_buckets(spark, name))
        t = t.join(F.broadcast(wanted.select("symbol", "exchange", "bucket")), ["bucket", "symbol", "exchange"],
                   "left_semi")
    return t.select(*schemas.BAR_COLUMNS)


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions present in the written rows."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if old is not None:
            spark.conf.set(key, old)


def stage(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` to a staging table in the shared folder and read it back."""
    spark = df.sparkSession
    name = new_table_name(spark, "staging")
    df.write.format("parquet").saveAsTable(name)
    return spark.table(name), name


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table this run created (staging tables), with its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def _partition_spec(row, columns: list[str]) -> str:
    def lit(v):
        return f"'{v}'" if isinstance(v, str) else str(v)
    return "PARTITION (" + ", ".join(f"{c}={lit(row[c])}" for c in columns) + ")"


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    cols = spark.catalog.listColumns(name)
    return [c.name for c in cols if c.isPartition]


def within_partitions(stored: DataFrame, rows: DataFrame, parts: list[str]) -> DataFrame:
    """The rows of a stored table in partitions that ``rows`` (laid out) have too.

    The values of each partition column in ``rows`` (intervals, months and buckets, which
    don't grow with the number of bars) become literal filters, so that the
    planned scan lists and reads no other partition.
    """
    values = rows.agg(*[F.collect_set(c).alias(c) for c in parts]).first()
    for c in parts:
        stored = stored.where(F.col(c).isin(values[c]))
    return stored.join(F.broadcast(rows.select(*parts).distinct()), parts, "left_semi")


def partitions_of_series(stored: DataFrame, series: DataFrame, series_key: list[str], parts: list[str], buckets: int) -> DataFrame:
    """The partitions in which a stored table has rows of ``series``, read from their buckets only."""
    laid = layout(series.withColumn("datetime", F.lit(None).cast("timestamp_ntz")), series_key, buckets)
    known = [c for c in parts if c != "month" and c in laid.columns]
    return within_partitions(stored, laid, known).join(F.broadcast(series), series_key, "left_semi").select(*parts)


_counts: ContextVar[dict[str, Counter] | None] = ContextVar("counts", default=None)


@contextmanager
def counted_changes():
    """Count, per table, the rows that are ``added`` and the stored rows whose values are
    ``changed`` by key while the block runs.

    Old and new rows are compared just before a write, in the partitions that it touches, so
    no copy of a table is needed to tell what a run did to it.
    """
    counts: dict[str, Counter] = defaultdict(Counter)
    token = _counts.set(counts)
    try:
        yield counts
    finally:
        _counts.reset(token)


def changed_rows(stored: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """The keys of ``rows`` that are stored with other values. Floats within 1e-9 of their size are equal."""
    def differs(field) -> Column:
        old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
        other = ~old.eqNullSafe(new)
        if isinstance(field.dataType, T.DoubleType):
            other &= F.coalesce(F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new)), F.lit(True))
        return other

    values = [differs(f) for f in stored.schema if f.name not in key]
    return stored.alias("old").join(rows.alias("new"), key).where(reduce(Column.__or__, values)).select(*key)


def rewrite_table(spark: SparkSession, name: str, new_rows: DataFrame | None = None,
                  drop_series: DataFrame | None = None, key: list[str] = schemas.BAR_KEY,
                  series_key: list[str] = SERIES_KEY, appendable: DataFrame | None = None,
                  rows_staged: bool = False) -> None:
    """Apply one change to a stored, partitioned per-series table.

    ``new_rows`` replace stored rows with the same ``key`` or are added;
    ``drop_series`` (``series_key`` columns) lose every stored row. Only the
    partitions involved are rewritten; partitions left empty are dropped.

    Rows that cannot replace anything are appended as new files instead of
    rewriting the partitions they land in: all rows if the table is empty, rows
    whose key is not stored (found by reading the stored keys of those partitions
    only), and all rows of the series in ``appendable`` (any of the ``series_key``
    columns), whose new rows lie after everything stored for them, such as a daily
    load resuming after each series' high-water mark, so they skip even the key
    check. Only rows replacing stored keys and dropped series go through the
    rewrite. New rows are staged in the shared folder first, one per key, so
    nothing is recomputed against the table while it changes (``rows_staged`` says
    that they already are); the rewrite runs before the append.
    """
    stored = spark.table(name)
    columns = stored.columns
    parts = _partition_columns(spark, name)
    buckets = table_buckets(spark, name)
    is_empty = stored.isEmpty()
    stagings = []
    added = new = drop = None
    if new_rows is not None:
        rows = new_rows
        if not rows_staged:
            rows, staging = stage(rows.dropDuplicates(key))
            stagings.append(staging)
        added = rows
        if not is_empty:
            if appendable is not None:
                keys = [c for c in series_key if c in appendable.columns]
                safe = F.broadcast(appendable.select(*keys).distinct())
                added = rows.join(safe, keys, "left_semi")
                rows = rows.join(safe, keys, "left_anti")
            if appendable is None or not rows.isEmpty():
                # Of the rest, rows whose key is not stored are appended as well; the
                # stored keys are read from the partitions the rows land in only.
                laid = layout(rows, series_key, buckets)
                on = list(dict.fromkeys([*key, *parts]))
                stored_keys = within_partitions(stored, laid, parts).select(*on).distinct().withColumn("_stored", F.lit(True))
                checked, staging = stage(laid.join(stored_keys, on, "left"))
                stagings.append(staging)
                fresh = checked.where("_stored IS NULL").select(*rows.columns)
                added = fresh if appendable is None else added.unionByName(fresh)
                new = checked.where("_stored").select(*columns)
                new = None if new.isEmpty() else new
        if (counts := _counts.get()) is not None:
            changed = 0 if new is None else changed_rows(within_partitions(stored, new, parts), new, on).count()
            counts[name].update(added=added.count(), changed=changed)
    if drop_series is not None and not is_empty:
        drop = drop_series.select(*series_key).distinct()
        drop = None if drop.isEmpty() else drop
    pieces = [] if new is None else [new.select(*parts)]
    if drop is not None:
        pieces.append(partitions_of_series(stored, drop, series_key, parts, buckets))
    if pieces:
        touched, staging = stage(reduce(DataFrame.unionByName, pieces).distinct())
        stagings.append(staging)
        if not touched.isEmpty():
            out = within_partitions(stored, touched, parts)
            if drop is not None:
                out = out.join(F.broadcast(drop), series_key, "left_anti")
            if new is not None:
                out = out.join(new.select(*key), key, "left_anti").unionByName(new)
            staged, staging = stage(out.select(*columns))
            stagings.append(staging)
            with _dynamic_overwrite(spark):
                _ordered(staged, parts).write.insertInto(name, overwrite=True)
            emptied = touched.join(staged.select(*parts).distinct(), parts, "left_anti")
            specs = [_partition_spec(r, parts) for r in emptied.collect()]
            if specs:
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(specs))
    if added is not None:
        _ordered(layout(added, series_key, buckets).select(*columns), parts).write.insertInto(name)
    for staging in stagings:
        drop_table(spark, staging)


def rewrite_bars(spark: SparkSession, name: str, new_rows: DataFrame | None = None,
                 drop_series: DataFrame | None = None) -> None:
    """``rewrite_table`` for the common bar table."""
    rewrite_table(spark, name, new_rows.select(*schemas.BAR_COLUMNS) if new_rows is not None else None,
                  drop_series, schemas.BAR_KEY, SERIES_KEY)


def replace_days(spark: SparkSession, name: str, days: DataFrame, rows: DataFrame) -> None:
    """Replace whole series-days (symbol, exchange, interval, ``day``) of a bar table by ``rows``.

    The partitions that hold these days follow from series and month, so no other is read or
    written; all other days in them are written back as they were."""
    parts, buckets, columns = _partition_columns(spark, name), table_buckets(spark, name), spark.table(name).columns
    days = days.select(*SERIES_KEY, "day").distinct()
    touched = materialise(layout(days.withColumn("datetime", F.col("day").cast("timestamp_ntz")), SERIES_KEY, buckets).select(*parts).distinct())
    kept = (within_partitions(spark.table(name), touched, parts).withColumn("day", F.to_date("datetime"))
            .join(days, [*SERIES_KEY, "day"], "left_anti").select(*columns))
    staged, staging = stage(kept.unionByName(bars_layout(rows, buckets).select(*columns)))
    with _dynamic_overwrite(spark):
        _ordered(staged, parts).write.insertInto(name, overwrite=True)
    emptied = touched.join(staged.select(*parts).distinct(), parts, "left_anti")
    specs = [_partition_spec(r, parts) for r in emptied.collect()]
    if specs:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(specs))
    drop_table(spark, staging)


def upsert_bars(spark: SparkSession, name: str, batch: DataFrame) -> None:
    """Save bars by key: new keys are added, existing keys replaced."""
    rewrite_bars(spark, name, new_rows=batch)


def delete_symbols(spark: SparkSession, name: str, series: DataFrame) -> None:
    """Remove whole series (symbol, exchange, interval); emptied partitions are dropped."""
    rewrite_bars(spark, name, drop_series=series)


def replace_symbols(spark: SparkSession, name: str, history: DataFrame) -> None:
    """Replace whole series by their full new history, in one rewrite."""
    rewrite_bars(spark, name, new_rows=history, drop_series=history.select(*SERIES_KEY).distinct())


def append_rows(df: DataFrame, name: str, columns: list[str]) -> None:
    """Append the named columns to a stored table, positionally in that order."""
    df.select(*columns).write.insertInto(name)


def append_new_rows(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Append only rows whose natural key is not stored yet (NULL-safe).

    Returns the rows appended; without any, nothing is written.
    """
    spark = df.sparkSession
    stored = spark.table(name).select(*key)
    cond = None
    for k in key:
        c = df[k].eqNullSafe(stored[k])
        cond = c if cond is None else cond & c
    fresh = df.join(stored, cond, "left_anti")
    fresh = materialise(fresh)
    if (counts := _counts.get()) is not None:
        counts[name].update(added=fresh.count())
    if not fresh.isEmpty():
        fresh.select(*spark.table(name).columns).write.insertInto(name)
    return fresh


def truncate_reload(df: DataFrame, name: str) -> None:
    """Replace the whole contents of an unpartitioned table with a snapshot."""
    staged, staging = stage(df.select(*df.sparkSession.table(name).columns))
    staged.write.insertInto(name, overwrite=True)
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {staging}")
