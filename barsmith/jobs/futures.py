"""Futures jobs: the product dimension, contract daily bars, per-day leaders,
the roll ledger and the continuous series stitched from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import codes
from barsmith.operators import bars as bar_ops
from barsmith.operators import futures as fut
from barsmith.operators import rolls
from barsmith.sources import feeds


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return feeds.read_table(spark, root, name)


def _contract_bars(spark: SparkSession, root: str) -> DataFrame:
    return fut.contract_bars(_t(spark, root, "contract_daily"), _t(spark, root, "products"))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per futures product."""
    return fut.product_dimension(_t(spark, root, "products"))


PRODUCT_DIMENSION_SQL = """
SELECT DISTINCT product, exchange, multiplier, price_tick, session_class, roll_threshold,
       upper(product) AS upper_product, product || '888' AS continuous
FROM products
"""


def continuous_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Each product's upper code, vendor continuous id, stored symbol and full id."""
    return fut.continuous_symbols(_t(spark, root, "products"))


CONTINUOUS_SYMBOL_SQL = """
SELECT DISTINCT product, upper(product) AS upper, upper(product) || '888' AS vendor_id,
       product || '888' AS symbol, product || '888.' || exchange AS vt_symbol
FROM products
"""


def contract_parts(spark: SparkSession, root: str) -> DataFrame:
    """Product and YYYYMM expiry of each contract id."""
    return fut.contract_parts(_t(spark, root, "contract_daily"))


CONTRACT_PARTS_SQL = """
SELECT DISTINCT order_book_id, regexp_replace(order_book_id, '[0-9]', '', 'g') AS product,
       CASE WHEN regexp_matches(right(order_book_id, 4), '^[0-9]{4}$')
            THEN 200000 + CAST(right(order_book_id, 4) AS INTEGER) END AS expiry
FROM contract_daily
"""

# Contract daily rows matched to products case-insensitively, one per contract-day.
_BARS_CTE = """
WITH p AS (SELECT DISTINCT product, exchange, roll_threshold FROM products),
cd AS (SELECT DISTINCT * FROM contract_daily),
b AS (SELECT p.product, p.exchange, p.roll_threshold, cd.*
      FROM cd JOIN p ON upper(regexp_replace(cd.order_book_id, '[0-9]', '', 'g')) = upper(p.product))
"""


def listed_contract_bars(spark: SparkSession, root: str, excluded: list[str] | None = None) -> DataFrame:
    """Daily bars of contracts listed that day, for configured products."""
    rows = fut.listed_contract_bars(_t(spark, root, "contract_daily"), _t(spark, root, "contract_listings"),
                                    _t(spark, root, "products"), excluded)
    return rows.select("product", "order_book_id", "date", "close", "volume", "open_interest")


LISTED_CONTRACT_BARS_SQL = """
WITH p AS (SELECT DISTINCT product FROM products)
SELECT p.product, c.order_book_id, c.date, c.close, c.volume, c.open_interest
FROM contract_daily c
JOIN p ON upper(regexp_replace(c.order_book_id, '[0-9]', '', 'g')) = upper(p.product)
WHERE EXISTS (SELECT 1 FROM contract_listings l WHERE l.contract = c.order_book_id
              AND l.listed_date <= c.date AND (l.delisted_date IS NULL OR c.date <= l.delisted_date))
"""


def top_volume_contract(spark: SparkSession, root: str) -> DataFrame:
    """The highest-volume contract of each product on each day."""
    return fut.top_volume_contract(_contract_bars(spark, root))


TOP_VOLUME_CONTRACT_SQL = _BARS_CTE + """
SELECT product, date, order_book_id AS contract, volume FROM b
QUALIFY row_number() OVER (PARTITION BY product, date ORDER BY volume DESC, order_book_id) = 1
"""


def nearest_expiry(spark: SparkSession, root: str) -> DataFrame:
    """The nearest-expiry contract of each product on each day."""
    return fut.nearest_expiry(_contract_bars(spark, root))


NEAREST_EXPIRY_SQL = _BARS_CTE + """
, e AS (SELECT product, date, order_book_id, 200000 + CAST(right(order_book_id, 4) AS INTEGER) AS expiry
        FROM b WHERE regexp_matches(right(order_book_id, 4), '^[0-9]{4}$'))
SELECT product, date, order_book_id AS contract, expiry FROM e
QUALIFY row_number() OVER (PARTITION BY product, date ORDER BY expiry, order_book_id) = 1
"""


def seed_by_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """Each product's first day led by one contract in both volume and open interest."""
    return fut.seed_by_liquidity(_contract_bars(spark, root))


SEED_BY_LIQUIDITY_SQL = _BARS_CTE + """
, m AS (SELECT *, max(volume) OVER (PARTITION BY product, date) AS mv,
               max(open_interest) OVER (PARTITION BY product, date) AS mo FROM b)
SELECT product, date, order_book_id AS contract FROM m
WHERE volume = mv AND open_interest = mo
QUALIFY row_number() OVER (PARTITION BY product ORDER BY date, order_book_id) = 1
"""


def seed_rolls(spark: SparkSession, root: str, sdate: str = "2024-12-31") -> DataFrame:
    """One starting roll-ledger row per product from the vendor's roll factors."""
    return fut.seed_rolls(_t(spark, root, "futures_factors"), _t(spark, root, "products"), sdate)


def normalize_futures_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed A continuous futures bars in the common bar schema."""
    return bar_ops.normalize_futures_bars(_t(spark, root, "feed_a_minute"), _t(spark, root, "products"))


NORMALIZE_FUTURES_BARS_SQL = """
WITH p AS (SELECT DISTINCT product, exchange FROM products)
SELECT p.product || '888' AS symbol, p.exchange, f.datetime - INTERVAL 1 MINUTE AS datetime,
       '1m' AS interval, f.volume, f.open AS open_price, f.high AS high_price, f.low AS low_price,
       f.close AS close_price, f.total_turnover AS turnover, f.open_interest
FROM feed_a_minute f JOIN p ON upper(p.product) || '888' = upper(f.order_book_id)
WHERE regexp_matches(f.order_book_id, '^[A-Za-z]+888$')
"""


def normalize_contract_daily(spark: SparkSession, root: str) -> DataFrame:
    """Contract daily bars in the common bar schema (interval d, midnight)."""
    return bar_ops.normalize_contract_daily(_t(spark, root, "contract_daily"), _t(spark, root, "products"))


NORMALIZE_CONTRACT_DAILY_SQL = """
WITH p AS (SELECT DISTINCT product, exchange FROM products)
SELECT c.order_book_id AS symbol, p.exchange, CAST(c.date AS TIMESTAMP) AS datetime, 'd' AS interval,
       c.volume, c.open AS open_price, c.high AS high_price, c.low AS low_price, c.close AS close_price,
       c.total_turnover AS turnover, c.open_interest
FROM contract_daily c JOIN p ON upper(regexp_replace(c.order_book_id, '[0-9]', '', 'g')) = upper(p.product)
"""


def roll_ledger(spark: SparkSession, root: str, overseas: bool = False) -> DataFrame:
    """The replayed roll ledger (domestic rule, or the overseas variant)."""
    b = _contract_bars(spark, root)
    cal = _t(spark, root, "trade_days")
    if overseas:
        return rolls.roll_history(b, cal, same_day=True, threshold=1.0)
    return rolls.roll_history(b, cal)


def _last_date(spark: SparkSession, root: str) -> str:
    return str(_t(spark, root, "contract_daily").agg(F.max("date")).first()[0])


def compute_roll_step(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Decide one day's rolls against the ledger replayed up to the day before."""
    day = d or _last_date(spark, root)
    b = _contract_bars(spark, root)
    cal = _t(spark, root, "trade_days")
    ledger = rolls.roll_history(b, cal)
    return rolls.roll_step(b, cal, ledger, day)


def dominant_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each product-day's dominant contract and whether the roll cooldown has passed."""
    b = _contract_bars(spark, root)
    days = (b.select("product", F.concat("product", F.lit("888."), "exchange").alias("label"), "date")
            .distinct())
    ledger = roll_ledger(spark, root)
    return rolls.dominant_as_of(days, ledger).select("product", "date", "contract", "last_record_date",
                                                     "eligible")


def roll_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Contracts that could replace each product-day's dominant one."""
    b = _contract_bars(spark, root)
    inc = dominant_as_of(spark, root).where(F.col("contract").isNotNull())
    return rolls.roll_candidates(b, inc).select("product", "date", "incumbent", "candidate",
                                                "volume_ratio", "oi_ratio")


def continuous_series(spark: SparkSession, root: str) -> DataFrame:
    """Each product's dominant-contract closes stitched by later ratios or spreads."""
    return rolls.continuous_series(_contract_bars(spark, root), roll_ledger(spark, root))


def roll_factor(spark: SparkSession, root: str) -> DataFrame:
    """Every replayed roll with its factor and spread recomputed from the
    closes of both contracts on its record date."""
    return rolls.roll_factors(roll_ledger(spark, root), _contract_bars(spark, root))


def roll_remarks(spark: SparkSession, root: str, sdate: str = "2024-12-31") -> DataFrame:
    """The remarks of the replayed rolls and of the vendor-seeded starting rows,
    read back into decision day, old contract and new contract."""
    replayed = roll_ledger(spark, root).select("order_book_id", "book_closure_date", "remarks")
    seeded = fut.seed_rolls(_t(spark, root, "futures_factors"), _t(spark, root, "products"), sdate).select(
        "order_book_id", "book_closure_date",
        codes.roll_remark(None, F.lit(None).cast("string"), "to_contract").alias("remarks"))
    both = replayed.withColumn("source", F.lit("replay")).unionByName(seeded.withColumn("source", F.lit("seed")))
    return both.select("source", "order_book_id", "book_closure_date", "remarks",
                       codes.remark_date("remarks").alias("remark_date"),
                       codes.remark_from("remarks").alias("from_contract"),
                       codes.remark_to("remarks").alias("to_contract"))


def roll_history_sql(threshold: float | None = None, same_day: bool = False, cooldown: int = 20,
                      then: str | None = None) -> str:
    """The roll replay as SQL: for every product, day and possible incumbent the
    decision rules 4 and 5 would take, then a recursive walk from each roll to
    the first later day past the cooldown where the incumbent is replaced.

    With ``then``, the replayed ledger is the CTE ``ledger`` (with the contract
    bars ``ball``, one row per contract-day of configured products) and
    ``then`` is the statement's final query."""
    m = "p.roll_threshold" if threshold is None else str(float(threshold))
    ex = "ev.d" if same_day else "(SELECT min(c.d) FROM cal c WHERE c.d > ev.d)"
    return f"""
WITH RECURSIVE
p AS (SELECT DISTINCT product, exchange, roll_threshold FROM products),
cal AS (SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d FROM trade_days),
bt AS (SELECT p.product, p.exchange, {m} AS m, cd.order_book_id AS c, cd.date AS d, cd.volume AS v,
              cd.open_interest AS oi, cd.close AS cl
       FROM (SELECT DISTINCT * FROM contract_daily) cd
       JOIN p ON upper(regexp_replace(cd.order_book_id, '[0-9]', '', 'g')) = upper(p.product)
       WHERE cd.date IN (SELECT d FROM cal)),
top AS (SELECT product, d, c AS top FROM bt
        QUALIFY row_number() OVER (PARTITION BY product, d ORDER BY v DESC, c) = 1),
liq AS (SELECT i.product, i.d, i.c AS inc, i.cl AS oc, x.c AS new, x.cl AS nc,
               row_number() OVER (PARTITION BY i.product, i.d, i.c ORDER BY
                 CASE WHEN regexp_matches(right(x.c, 4), '^[0-9]{{4}}$') THEN 200000 + CAST(right(x.c, 4) AS INTEGER) END
                 NULLS LAST, x.c) AS rk
        FROM bt i JOIN bt x ON x.product = i.product AND x.d = i.d AND x.c > i.c
             AND x.v >= i.m * i.v AND x.oi >= i.m * i.oi),
step AS (SELECT product, d, inc, new, 'liquidity' AS reason, oc, nc FROM liq WHERE rk = 1
         UNION ALL
         SELECT t.product, t.d, ic.inc, t.top, 'missing', NULL, NULL
         FROM top t JOIN (SELECT DISTINCT product, c AS inc FROM bt) ic ON ic.product = t.product
         WHERE NOT EXISTS (SELECT 1 FROM bt WHERE bt.product = t.product AND bt.d = t.d AND bt.c = ic.inc)),
ev AS (SELECT t.product, t.d, NULL::VARCHAR AS old, t.top AS new, 'initial' AS reason,
              NULL::DOUBLE AS oc, NULL::DOUBLE AS nc
       FROM top t WHERE t.d = (SELECT min(t2.d) FROM top t2 WHERE t2.product = t.product)
       UNION ALL
       SELECT s.product, s.d, s.inc, s.new, s.reason, s.oc, s.nc
       FROM ev e JOIN step s ON s.product = e.product AND s.inc = e.new
       WHERE s.d = (SELECT min(s2.d) FROM step s2 WHERE s2.product = e.product AND s2.inc = e.new
                    AND s2.d > e.d + {cooldown})),
ball AS (SELECT p.product, p.exchange, p.roll_threshold AS m, cd.order_book_id AS c, cd.date AS d,
                cd.volume AS v, cd.open_interest AS oi, cd.close AS cl
         FROM (SELECT DISTINCT * FROM contract_daily) cd
         JOIN p ON upper(regexp_replace(cd.order_book_id, '[0-9]', '', 'g')) = upper(p.product)),
ledger AS (
SELECT p.product || '888.' || p.exchange AS order_book_id, ev.d AS book_closure_date, {ex} AS ex_date,
       ev.d AS create_date, CASE WHEN ev.nc <> 0 THEN ev.oc / ev.nc END AS ex_factor, ev.oc - ev.nc AS spread,
       ev.oc AS close, strftime(ev.d, '%Y%m%d') || ' switch ' || coalesce(ev.old, 'None') || ' to ' || ev.new AS remarks,
       ev.old AS from_contract, ev.new AS to_contract, ev.reason
FROM ev JOIN p USING (product))
""" + (then or "SELECT * FROM ledger")


# Each product-day's dominant contract, on top of the replayed ledger.
_DOMINANT_CTE = """
, dom AS (SELECT dy.product, dy.d AS date, arg_max(l.to_contract, l.book_closure_date) AS contract,
                 max(l.book_closure_date) AS last_record_date
          FROM (SELECT DISTINCT product, exchange, d FROM ball) dy
          LEFT JOIN ledger l ON l.order_book_id = dy.product || '888.' || dy.exchange AND l.ex_date <= dy.d
          GROUP BY 1, 2)
"""

DOMINANT_AS_OF_SQL = roll_history_sql(then=_DOMINANT_CTE + """
SELECT product, date, contract, last_record_date,
       last_record_date IS NULL OR date - last_record_date > 20 AS eligible FROM dom
""")

ROLL_CANDIDATES_SQL = roll_history_sql(then=_DOMINANT_CTE + """
SELECT dm.product, dm.date, dm.contract AS incumbent, x.c AS candidate,
       CASE WHEN i.v <> 0 THEN x.v / i.v END AS volume_ratio, CASE WHEN i.oi <> 0 THEN x.oi / i.oi END AS oi_ratio
FROM dom dm
JOIN ball i ON i.product = dm.product AND i.d = dm.date AND i.c = dm.contract
JOIN ball x ON x.product = dm.product AND x.d = dm.date AND x.c > i.c AND x.v >= i.m * i.v AND x.oi >= i.m * i.oi
""")

CONTINUOUS_SERIES_SQL = roll_history_sql(then="""
, iv AS (SELECT order_book_id, ex_date, to_contract,
                lead(ex_date) OVER w AS next_ex,
                coalesce(product(coalesce(ex_factor, 1.0)) OVER later, 1.0) AS later_ratio,
                coalesce(sum(coalesce(spread, 0.0)) OVER later, 0.0) AS later_spread
         FROM ledger
         WINDOW w AS (PARTITION BY order_book_id ORDER BY ex_date, book_closure_date),
                later AS (PARTITION BY order_book_id ORDER BY ex_date, book_closure_date
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT b.product, b.d AS date, b.c AS contract, b.cl AS close, b.cl / iv.later_ratio AS ratio_close,
       b.cl - iv.later_spread AS spread_close
FROM ball b JOIN iv ON iv.order_book_id = b.product || '888.' || b.exchange AND iv.to_contract = b.c
     AND b.d >= iv.ex_date AND (iv.next_ex IS NULL OR b.d < iv.next_ex)
""")

ROLL_FACTOR_SQL = roll_history_sql(then="""
SELECT l.order_book_id, l.book_closure_date, l.from_contract, l.to_contract, o.cl AS old_close, n.cl AS new_close,
       CASE WHEN n.cl <> 0 THEN o.cl / n.cl END AS ex_factor, o.cl - n.cl AS spread
FROM ledger l
LEFT JOIN (SELECT DISTINCT c, d, cl FROM ball) o ON o.c = l.from_contract AND o.d = l.book_closure_date
LEFT JOIN (SELECT DISTINCT c, d, cl FROM ball) n ON n.c = l.to_contract AND n.d = l.book_closure_date
""")

ROLL_REMARKS_SQL = roll_history_sql(then=r"""
, ff AS (SELECT f.*, p.product, p.exchange FROM futures_factors f
         JOIN p ON upper(regexp_replace(f.underlying_symbol, '[0-9]', '', 'g')) = upper(p.product)
         WHERE f.ex_date <= DATE '2024-12-31'),
lastff AS (SELECT product, exchange, max(ex_date) AS ex_date FROM ff GROUP BY 1, 2),
seed AS (SELECT l.product || '888.' || l.exchange AS order_book_id, l.ex_date AS book_closure_date,
                'switch None to ' || max(ff.dominant) AS remarks
         FROM lastff l JOIN ff USING (product, exchange, ex_date) GROUP BY 1, 2),
r AS (SELECT 'replay' AS source, order_book_id, book_closure_date, remarks FROM ledger
      UNION ALL SELECT 'seed', order_book_id, book_closure_date, remarks FROM seed)
SELECT source, order_book_id, book_closure_date, remarks,
       CASE WHEN regexp_extract(remarks, '^(?:([0-9]{8}) )?switch (\S+) to (\S+)$', 1) <> ''
            THEN strptime(regexp_extract(remarks, '^(?:([0-9]{8}) )?switch (\S+) to (\S+)$', 1), '%Y%m%d')::DATE
       END AS remark_date,
       nullif(nullif(regexp_extract(remarks, '^(?:([0-9]{8}) )?switch (\S+) to (\S+)$', 2), ''), 'None')
         AS from_contract,
       regexp_extract(remarks, '(\S+)$', 1) AS to_contract
FROM r
""")


def compare_dominants(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which the replayed ledger and the vendor track different contracts of a product."""
    ratios = _t(spark, root, "futures_factors").where("adjust_method = 'ratio'")
    vendor = fut.match_products(ratios, _t(spark, root, "products"), "underlying_symbol")
    return rolls.compare_dominants(dominant_as_of(spark, root), vendor, _contract_bars(spark, root))


COMPARE_DOMINANTS_SQL = roll_history_sql(then=_DOMINANT_CTE + """
, ff AS (SELECT p.product, f.ex_date, max(f.dominant) AS vendor
         FROM futures_factors f JOIN p ON upper(f.underlying_symbol) = upper(p.product) WHERE f.adjust_method = 'ratio' GROUP BY 1, 2),
j AS (SELECT product, date, contract AS own,
             (SELECT arg_max(vendor, ex_date) FROM ff WHERE ff.product = dom.product AND ff.ex_date <= dom.date) AS vendor FROM dom),
t AS (SELECT *, own IS DISTINCT FROM lag(own) OVER w OR vendor IS DISTINCT FROM lag(vendor) OVER w AS starts
      FROM j WINDOW w AS (PARTITION BY product ORDER BY date)),
r AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product ORDER BY date) AS spell FROM t),
cl AS (SELECT DISTINCT c, d, cl FROM ball WHERE cl > 0)
SELECT r.product, min(r.date) AS start_date, max(r.date) AS end_date, count(*) AS days, own AS own_contract, vendor AS vendor_contract,
       avg(a.cl / b.cl) AS close_ratio
FROM r LEFT JOIN cl a ON a.c = own AND a.d = r.date LEFT JOIN cl b ON b.c = vendor AND b.d = r.date
WHERE own <> vendor GROUP BY r.product, own, vendor, spell
""")
