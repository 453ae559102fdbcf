"""Stock-trade analyses over a cleaned trade log: mean price per symbol, busiest symbol-day,
largest jump in daily volume, and the most sold and most bought symbols. Two jobs need only some columns
and use all trades that have them: end-of-day price bars, and unusually large orders for review.

Cleaning removes exact duplicate rows (keeping one copy) and then every row with a null in any
column; every other analysis here runs on the cleaned trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import (conditional_counts, deduplicate, drop_null_rows, duplicate_summary, lag_delta,
                              mean_by, running_totals, top_k, union_all)
from quarry.session import new_folder, stored
from quarry.tables import store, table

TRADE_COLUMNS = ["trade_id", "stock_symbol", "trade_type", "trade_date", "trade_time", "trade_price",
                 "trade_volume", "trade_currency", "trade_fee", "trade_notes"]


def clean(trades: DataFrame) -> DataFrame:
    """Distinct rows without any null field."""
    return drop_null_rows(deduplicate(trades.select(*TRADE_COLUMNS)))


def mean_price(trades: DataFrame) -> DataFrame:
    """Mean price per symbol, rounded half up to a whole number."""
    return mean_by(clean(trades), ["stock_symbol"], "trade_price", 0, name="avg_price")


def busiest_symbol(trades: DataFrame) -> DataFrame:
    """The (symbol, date) with the most trades; ties to the smallest symbol, then earliest date."""
    counts = clean(trades).groupBy("stock_symbol", "trade_date").agg(F.count(F.lit(1)).cast("bigint").alias("trades"))
    return top_k(counts, [F.col("trades").desc()], 1, [F.col("stock_symbol"), F.col("trade_date")])


def largest_volume_jump(trades: DataFrame) -> DataFrame:
    """The largest rise in a symbol's daily volume over its previous trading date."""
    daily = clean(trades).groupBy("stock_symbol", "trade_date").agg(F.sum("trade_volume").alias("volume"))
    deltas = lag_delta(daily, ["stock_symbol"], [F.col("trade_date")], "volume", "volume_change")
    deltas = deltas.where(F.col("volume_change").isNotNull())
    return top_k(deltas.select("stock_symbol", "trade_date", F.col("volume_change").cast("bigint")),
                 [F.col("volume_change").desc()], 1, [F.col("stock_symbol"), F.col("trade_date")])


def most_sold_and_bought(trades: DataFrame, buy: str = "buy", sell: str = "sold") -> DataFrame:
    """Two labelled rows: the symbol sold most often and the one bought most often.

    Trade types match exactly (case-sensitive); ties go to the smallest symbol.
    """
    counts = conditional_counts(clean(trades), ["stock_symbol"],
                                {"sold": F.col("trade_type") == sell, "bought": F.col("trade_type") == buy})
    sold = top_k(counts.select("stock_symbol", F.col("sold").alias("trades")), [F.col("trades").desc()], 1,
                 [F.col("stock_symbol")])
    bought = top_k(counts.select("stock_symbol", F.col("bought").alias("trades")), [F.col("trades").desc()], 1,
                   [F.col("stock_symbol")])
    return union_all(sold, bought, labels=["most_sold", "most_bought"], label_col="description")


def daily_bars(trades: DataFrame) -> DataFrame:
    """One price bar per symbol, currency and trading date: ``open``, ``high``, ``low``, ``close``, ``volume`` and
    ``mean_price``, weighted by volume (null without any).

    Repeated rows count once; rows that lack a column used here are left out. The first and last trade go by
    time, then trade id, then price. Every value is an aggregate that is combined before the shuffle.
    """
    used = ["stock_symbol", "trade_currency", "trade_date", "trade_time", "trade_price", "trade_volume"]
    order = F.struct("trade_time", "trade_id", "trade_price")
    volume = F.sum("trade_volume").cast("bigint")
    return deduplicate(trades.select(*TRADE_COLUMNS)).dropna(subset=used).groupBy("stock_symbol", "trade_currency", "trade_date").agg(
        F.min_by("trade_price", order).alias("open"), F.max("trade_price").alias("high"), F.min("trade_price").alias("low"),
        F.max_by("trade_price", order).alias("close"), volume.alias("volume"),
        (F.sum(F.col("trade_price") * F.col("trade_volume")) / F.nullif(volume, F.lit(0))).alias("mean_price"))


def large_orders(trades: DataFrame, percent: int = 99) -> DataFrame:
    """Trades worth more than ``percent`` % of all trades in their currency: ``trade_id``, ``trade_currency``,
    ``trade_value`` and ``review_limit``, the smallest value that so many trades don't exceed.

    The limit is exact. It comes from running counts over the distinct values, cut over tasks by value, so a
    currency that most trades are in is not sorted in one place.
    """
    value = (F.col("trade_price") * F.col("trade_volume")).alias("trade_value")
    orders = stored(deduplicate(trades.select(*TRADE_COLUMNS)).dropna(subset=["trade_currency", "trade_price", "trade_volume"])
                    .select("trade_id", "trade_currency", value), "orders")
    counts = orders.groupBy("trade_currency", "trade_value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, "trade_value", "n", "before", "all", keys=["trade_currency"])
    reached = (100 * F.col("before") < percent * F.col("all")) & (100 * (F.col("before") + F.col("n")) >= percent * F.col("all"))
    limits = ranked.where(reached).select("trade_currency", F.col("trade_value").alias("review_limit"))
    return orders.join(limits, "trade_currency").where("trade_value > review_limit").select(
        "trade_id", "trade_currency", "trade_value", "review_limit")


def write_cleaned(trades: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store the cleaned trade table as Parquet and return it."""
    return store(clean(trades), path, mode)


def trade_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned trades, stored in a new folder under the checkpoint root."""
    return write_cleaned(table(spark, root, "trade_log"), new_folder(spark, "trades"))


def trade_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_summary(table(spark, root, "trade_log").select(*TRADE_COLUMNS))


def trade_mean_price(spark: SparkSession, root: str) -> DataFrame:
    return mean_price(table(spark, root, "trade_log"))


def trade_busiest_symbol(spark: SparkSession, root: str) -> DataFrame:
    return busiest_symbol(table(spark, root, "trade_log"))


def trade_largest_volume_jump(spark: SparkSession, root: str) -> DataFrame:
    return largest_volume_jump(table(spark, root, "trade_log"))


def trade_most_sold_and_bought(spark: SparkSession, root: str) -> DataFrame:
    return most_sold_and_bought(table(spark, root, "trade_log"))


def trade_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The daily bars, stored in a new folder under the checkpoint root."""
    return store(daily_bars(table(spark, root, "trade_log")), new_folder(spark, "daily-bars"))


def trade_large_orders(spark: SparkSession, root: str) -> DataFrame:
    return large_orders(table(spark, root, "trade_log"))


# Reference SQL (DuckDB) for each query above.
_CLEAN = """(SELECT DISTINCT * FROM trade_log WHERE trade_id IS NOT NULL AND stock_symbol IS NOT NULL
   AND trade_type IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL AND trade_price IS NOT NULL
   AND trade_volume IS NOT NULL AND trade_currency IS NOT NULL AND trade_fee IS NOT NULL
   AND trade_notes IS NOT NULL)"""

TRADE_CLEANING_SQL = f"SELECT * FROM {_CLEAN} t"

TRADE_DUPLICATE_SUMMARY_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_log)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_log)) AS duplicate_rows
FROM trade_log
"""

TRADE_MEAN_PRICE_SQL = f"""
SELECT stock_symbol, CAST(round(avg(trade_price), 0) AS DOUBLE) AS avg_price FROM {_CLEAN} t GROUP BY 1
"""

TRADE_BUSIEST_SYMBOL_SQL = f"""
SELECT stock_symbol, trade_date, CAST(count(*) AS BIGINT) AS trades FROM {_CLEAN} t
GROUP BY 1, 2 ORDER BY trades DESC, stock_symbol, trade_date LIMIT 1
"""

TRADE_LARGEST_VOLUME_JUMP_SQL = f"""
WITH d AS (SELECT stock_symbol, trade_date, sum(trade_volume) AS volume FROM {_CLEAN} t GROUP BY 1, 2),
c AS (SELECT stock_symbol, trade_date,
             volume - lag(volume) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS volume_change FROM d)
SELECT stock_symbol, trade_date, CAST(volume_change AS BIGINT) AS volume_change FROM c
WHERE volume_change IS NOT NULL ORDER BY volume_change DESC, stock_symbol, trade_date LIMIT 1
"""

TRADE_MOST_SOLD_AND_BOUGHT_SQL = f"""
WITH c AS (SELECT stock_symbol, count(*) FILTER (WHERE trade_type = 'sold') AS sold,
                  count(*) FILTER (WHERE trade_type = 'buy') AS bought FROM {_CLEAN} t GROUP BY 1)
(SELECT 'most_sold' AS description, stock_symbol, CAST(sold AS BIGINT) AS trades FROM c
 ORDER BY sold DESC, stock_symbol LIMIT 1)
UNION ALL
(SELECT 'most_bought', stock_symbol, CAST(bought AS BIGINT) FROM c ORDER BY bought DESC, stock_symbol LIMIT 1)
"""

TRADE_DAILY_BARS_SQL = """
SELECT stock_symbol, trade_currency, trade_date, arg_min(trade_price, (trade_time, trade_id, trade_price)) AS open,
       max(trade_price) AS high, min(trade_price) AS low, arg_max(trade_price, (trade_time, trade_id, trade_price)) AS close,
       CAST(sum(trade_volume) AS BIGINT) AS volume, sum(trade_price * trade_volume) / nullif(sum(trade_volume), 0) AS mean_price
FROM (SELECT DISTINCT * FROM trade_log) WHERE stock_symbol IS NOT NULL AND trade_currency IS NOT NULL AND trade_date IS NOT NULL
  AND trade_time IS NOT NULL AND trade_price IS NOT NULL AND trade_volume IS NOT NULL
GROUP BY 1, 2, 3
"""

TRADE_LARGE_ORDERS_SQL = """
WITH o AS (SELECT trade_id, trade_currency, trade_price * trade_volume AS trade_value FROM (SELECT DISTINCT * FROM trade_log)
           WHERE trade_currency IS NOT NULL AND trade_price IS NOT NULL AND trade_volume IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_currency ORDER BY trade_value) AS place,
             count(*) OVER (PARTITION BY trade_currency) AS n FROM o),
l AS (SELECT trade_currency, min(trade_value) AS review_limit FROM r WHERE 100 * place >= 99 * n GROUP BY 1)
SELECT trade_id, trade_currency, trade_value, review_limit FROM o JOIN l USING (trade_currency) WHERE trade_value > review_limit
"""
