"""Transaction-ledger jobs over stored responses of a paged transactions API: typed transaction
rows, balances per user, quarantined amounts, repeated postings, and spending per city.

Input: ``ledger_pages`` (fetch_id, page_no, http_status, fetched_at, body). Only successful
fetches are used, and for each page the latest fetch (largest fetch_id) wins, since failed
fetches are retried and some pages were fetched twice. Each element of the body's ``data`` array
is one record; its order is (page_no, position in ``data``).

``transactions`` reads the fields that a schema names. ``records`` keeps each record whole as a ``VARIANT``, so
fields that the service adds later are stored as well and can be read without a new load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DecimalType, LongType, StringType, StructField, StructType)

from quarry.functions import parse_money
from quarry.session import new_folder
from quarry.tables import store, table

RECORD_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("userId", LongType()),
    StructField("userName", StringType()),
    StructField("timestamp", LongType()),
    StructField("txnType", StringType()),
    StructField("amount", StringType()),
])
BODY_SCHEMA = StructType([StructField("data", ArrayType(RECORD_SCHEMA))])

COUNTED_TYPES = ("credit", "debit")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per page_no, the body of the latest successful fetch."""
    ok = pages.where(F.col("http_status") == 200)
    return ok.groupBy("page_no").agg(F.max_by("body", "fetch_id").alias("body"))


def transactions(pages: DataFrame) -> DataFrame:
    """One typed row per record of the latest successful fetch of each page.

    Bodies that are not JSON objects with a ``data`` array give no rows; missing fields give
    null. ``amount`` is parsed from text such as ``$1,342.02``; ``amount_text`` keeps it as written.
    """
    parsed = latest_pages(pages).select("page_no", F.from_json("body", BODY_SCHEMA).alias("_b"))
    recs = parsed.select("page_no", F.posexplode("_b.data").alias("position", "r"))
    return recs.select(
        F.col("page_no").cast("int"),
        F.col("position").cast("int"),
        F.col("r.id").alias("txn_id"),
        F.col("r.userId").alias("user_id"),
        F.col("r.userName").alias("user_name"),
        F.col("r.timestamp").alias("txn_ms"),
        F.col("r.txnType").alias("txn_type"),
        parse_money(F.col("r.amount")).alias("amount"),
        F.col("r.amount").alias("amount_text"),
    )


def records(pages: DataFrame) -> DataFrame:
    """One row per record of the latest successful fetch of each page: ``page_no``, ``position`` and ``record``, a
    ``VARIANT`` with all its fields. Bodies that are not JSON objects with a ``data`` array give no rows."""
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    return latest_pages(pages).select("page_no", F.posexplode(data).alias("position", "record"))


def _field(path: str, kind: str) -> Column:
    """A field of ``record``, null where it is missing or of another type (a number is never read as text)."""
    held = F.schema_of_variant(F.try_variant_get("record", path, "variant"))
    return F.when(held == kind, F.try_variant_get("record", path, kind))


def city_spending(stored_records: DataFrame) -> DataFrame:
    """Per city as written in the record's ``location`` (null where there is none): ``transactions``, distinct ``users``,
    and ``spent``, the sum of its debits with a readable amount. Other fields may be absent, new or of any type."""
    debit = F.lower(_field("$.txnType", "STRING")) == "debit"
    typed = stored_records.select(_field("$.location.city", "STRING").alias("city"), _field("$.userId", "BIGINT").alias("user_id"),
                                  F.when(debit, parse_money(_field("$.amount", "STRING"))).alias("debit"))
    return typed.groupBy("city").agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("users"),
                                     F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(38,6)").alias("spent"))


def counted_postings(txns: DataFrame) -> DataFrame:
    """Credits and debits with a parsed amount, with a signed amount (debits negative)."""
    kind = F.lower("txn_type")
    return (txns.where(kind.isin(*COUNTED_TYPES) & F.col("amount").isNotNull())
            .withColumn("signed", F.when(kind == "debit", -F.col("amount")).otherwise(F.col("amount"))))


def balances(txns: DataFrame) -> DataFrame:
    """Credits minus debits per user (2 decimals, half to even), keeping only the last posting by
    (page_no, position) for each user and timestamp; the name is the user's last record's. Records
    without a user id count as one user."""
    kind, order = F.lower("txn_type"), F.struct("page_no", "position")
    counts = kind.isin(*COUNTED_TYPES) & F.col("amount").isNotNull()
    signed = F.when(kind == "debit", -F.col("amount")).otherwise(F.col("amount"))
    per_time = txns.groupBy("user_id", "txn_ms").agg(
        F.max_by(signed, F.when(counts, order)).alias("signed"), F.max(order).alias("last"), F.max_by("user_name", order).alias("user_name"))
    per_user = per_time.groupBy("user_id").agg(F.sum("signed").alias("_sum"), F.max_by("user_name", "last").alias("user_name"))
    return per_user.where(F.col("_sum").isNotNull()).select(
        "user_id", "user_name", F.bround(F.col("_sum"), 2).cast(DecimalType(38, 2)).alias("balance"))


def unparsed_amounts(txns: DataFrame) -> DataFrame:
    """Records whose amount text does not yield a number, for quarantine."""
    return txns.where(F.col("amount").isNull()).select("page_no", "position", "txn_id", "amount_text")


def duplicate_postings(txns: DataFrame) -> DataFrame:
    """(user, timestamp) pairs with more than one counted posting, with the amount that wins."""
    order = F.struct("page_no", "position")
    return (counted_postings(txns).groupBy("user_id", "txn_ms")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.max_by("signed", order).cast(DecimalType(28, 6)).alias("kept_amount"))
            .where(F.col("records") > 1))


def write_transactions(pages: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store the typed transactions as Parquet and return them."""
    return store(transactions(pages).drop("amount_text"), path, mode)


def write_balances(pages: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store the balances per user as Parquet and return them."""
    return store(balances(transactions(pages)), path, mode)


def ledger_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The typed transactions, stored in a new folder under the checkpoint root."""
    return write_transactions(table(spark, root, "ledger_pages"), new_folder(spark, "transactions"))


def ledger_balances(spark: SparkSession, root: str) -> DataFrame:
    """The balances per user, stored in a new folder under the checkpoint root."""
    return write_balances(table(spark, root, "ledger_pages"), new_folder(spark, "balances"))


def ledger_city_spending(spark: SparkSession, root: str) -> DataFrame:
    """Spending per city, from the whole records stored in a new folder under the checkpoint root."""
    return city_spending(store(records(table(spark, root, "ledger_pages")), new_folder(spark, "ledger-records")))


def ledger_unparsed_amounts(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_amounts(transactions(table(spark, root, "ledger_pages")))


def ledger_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_postings(transactions(table(spark, root, "ledger_pages")))


# Reference SQL (DuckDB) for each query above.
_RECS = """
SELECT page_no, CAST(pos - 1 AS INTEGER) AS position, r.id AS txn_id, r.userId AS user_id, r.userName AS user_name,
       r."timestamp" AS txn_ms, r.txnType AS txn_type,
       CASE WHEN strpos(r.amount, '$') > 0
            THEN TRY_CAST(replace(substr(r.amount, strpos(r.amount, '$') + 1), ',', '') AS DECIMAL(28,6)) END AS amount,
       r.amount AS amount_text
FROM (SELECT page_no, unnest(j.data) AS r, unnest(range(1, len(j.data) + 1)) AS pos FROM (
        SELECT page_no, from_json(arg_max(body, fetch_id),
          '{"data":[{"id":"BIGINT","userId":"BIGINT","userName":"VARCHAR","timestamp":"BIGINT","txnType":"VARCHAR","amount":"VARCHAR"}]}') AS j
        FROM ledger_pages WHERE http_status = 200 GROUP BY page_no))"""

_POSTINGS = f"""
SELECT *, CASE WHEN lower(txn_type) = 'debit' THEN -amount ELSE amount END AS signed FROM ({_RECS})
WHERE lower(txn_type) IN ('credit', 'debit') AND amount IS NOT NULL"""

LEDGER_TRANSACTIONS_SQL = f"""
SELECT page_no, position, txn_id, user_id, user_name, txn_ms, txn_type, amount FROM ({_RECS})
"""

LEDGER_BALANCES_SQL = f"""
WITH k AS (SELECT user_id, txn_ms, arg_max(signed, page_no * 1000000 + position) AS signed FROM ({_POSTINGS})
           GROUP BY 1, 2),
n AS (SELECT user_id, arg_max(user_name, page_no * 1000000 + position) AS user_name FROM ({_RECS}) GROUP BY 1)
SELECT k.user_id, n.user_name, CAST(round_even(sum(k.signed), 2) AS DECIMAL(38,2)) AS balance
FROM k LEFT JOIN n ON k.user_id IS NOT DISTINCT FROM n.user_id GROUP BY k.user_id, n.user_name
"""

LEDGER_CITY_SPENDING_SQL = """
WITH r AS (SELECT unnest(from_json(body, '{"data":["JSON"]}').data) AS r FROM (
             SELECT arg_max(body, fetch_id) AS body FROM ledger_pages WHERE http_status = 200 GROUP BY page_no)),
f AS (SELECT CASE WHEN json_type(r, '$.location.city') = 'VARCHAR' THEN r->>'$.location.city' END AS city,
             CASE WHEN json_type(r, '$.userId') IN ('BIGINT', 'UBIGINT') THEN CAST(r->>'$.userId' AS BIGINT) END AS user_id,
             CASE WHEN lower(r->>'$.txnType') = 'debit' AND contains(r->>'$.amount', '$')
                  THEN TRY_CAST(replace(substr(r->>'$.amount', strpos(r->>'$.amount', '$') + 1), ',', '') AS DECIMAL(28,6)) END AS debit FROM r)
SELECT city, count(*) AS transactions, count(DISTINCT user_id) AS users, CAST(coalesce(sum(debit), 0) AS DECIMAL(38,6)) AS spent FROM f GROUP BY 1
"""

LEDGER_UNPARSED_AMOUNTS_SQL = f"""
SELECT page_no, position, txn_id, amount_text FROM ({_RECS}) WHERE amount IS NULL
"""

LEDGER_DUPLICATE_POSTINGS_SQL = f"""
SELECT user_id, txn_ms, CAST(count(*) AS BIGINT) AS records,
       CAST(arg_max(signed, page_no * 1000000 + position) AS DECIMAL(28,6)) AS kept_amount
FROM ({_POSTINGS}) GROUP BY 1, 2 HAVING count(*) > 1
"""
