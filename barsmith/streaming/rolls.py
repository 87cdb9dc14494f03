"""The dominant-contract decision as a stream of daily contract bars.

Each product's incumbent, last record date and last processed day live in
Spark's state store (``applyInPandasWithState`` keyed by product), so a
restart from the checkpoint resumes exactly where the previous run stopped.
A product-day already processed is ignored if delivered again. Each day is
decided by the same rule as the batch replay, so after all input the ledger
equals the replayed one. Batches must hold whole product-days; events are
appended to the ledger by natural key, so a replayed batch adds nothing.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from barsmith import schemas
from barsmith.functions import codes
from barsmith.operators import calendar as cal
from barsmith.operators.rolls import RollState, as_date, decide_day
from barsmith.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = "incumbent string, last_record_date date, last_day date"
ROLL_COLUMNS = list(schemas.ROLL_COLUMNS)


def _decide(key, pdfs, state):
    """Fold one product's newly arrived days into its state."""
    if state.exists:
        incumbent, last_rd, last_day = state.get
    else:
        incumbent, last_rd, last_day = None, None, None
    st = RollState(incumbent, as_date(last_rd))
    last_day = as_date(last_day)
    pdf = pd.concat(list(pdfs), ignore_index=True)
    out = []
    if not pdf.empty:
        pdf = pdf.drop_duplicates(["order_book_id", "date"]).sort_values(["date", "order_book_id"])
        label, m = pdf["label"].iloc[0], float(pdf["m"].iloc[0])
        for d, day in pdf.groupby("date", sort=True):
            d = as_date(d)
            if last_day is not None and d <= last_day:
                continue
            ev = decide_day(day, st, d, as_date(day["next_day"].iloc[0]), m, label)
            last_day = d
            if ev is not None:
                out.append(ev)
    state.update((st.incumbent, st.last_record_date, last_day))
    yield pd.DataFrame(out, columns=ROLL_COLUMNS)


def decisions(stream: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll events from a stream of contract daily rows (stream-static joins to
    the product dimension and the calendar neighbours, both small)."""
    prods = (products.dropDuplicates(["product"])
             .select("product", "exchange", "roll_threshold", F.upper("product").alias("_u")))
    nb = cal.neighbours(calendar).withColumnRenamed("day", "date")
    rows = (stream.withColumn("_u", F.upper(codes.contract_product("order_book_id")))
            .join(F.broadcast(prods), "_u")
            .join(F.broadcast(nb), "date")
            .select("product", codes.continuous_vt_symbol("product", "exchange").alias("label"),
                    F.col("roll_threshold").alias("m"), "date", "next_day", "order_book_id", "volume",
                    "open_interest", "close"))
    return rows.groupBy("product").applyInPandasWithState(
        _decide, schemas.ROLLS, STATE, "append", GroupStateTimeout.NoTimeout)


def run_roll_stream(spark: SparkSession, source: str, ledger: str, checkpoint: str,
                    products: DataFrame, calendar: DataFrame, max_files_per_trigger: int | None = None):
    """Consume the contract daily files landed so far into the roll ledger, then stop.

    They make one batch, so a day may be spread over several files. Set
    ``max_files_per_trigger`` only where each file holds whole product-days, in date order.
    """
    reader = spark.readStream.schema(schemas.FEEDS["contract_daily"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = decisions(reader.parquet(source), products, calendar)
    query = (events.writeStream
             .foreachBatch(lambda df, _epoch: tables.append_new_rows(
                 df.select(*schemas.ROLL_COLUMNS), ledger, ["order_book_id", "book_closure_date"]))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
