"""Billing reminders: for each patient and reminder channel, the last reminder and the first payment
strictly after it; per channel the mean wait in 10,000-second ticks; and the bills still to be reminded of.

Input: ``billing_feed`` (record_id, patient_id, record_type in ``bill``/``communication``/
``payment``, channel_type for communications, amount, event_seconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import next_event_after, running
from quarry.tables import table

TICK_SECONDS = 10000


def to_tick(seconds: Column | str, tick: int = TICK_SECONDS) -> Column:
    """Floor division of epoch seconds into ticks, exact for any sign."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return ((s - F.pmod(s, F.lit(tick))) / F.lit(tick)).cast("bigint")


def payment_after_message(feed: DataFrame, tick: int = TICK_SECONDS) -> DataFrame:
    """Per (patient, channel) with a message: the last message tick and the first payment tick
    strictly after it (null when none). A payment may answer several channels.

    Messages are reduced to one row per (patient, channel) and payments to distinct
    (patient, tick) before the as-of join, which never pairs a patient's messages with all payments.
    """
    messages = (feed.where((F.col("record_type") == "communication") & F.col("channel_type").isNotNull())
                .groupBy("patient_id", "channel_type")
                .agg(F.max(to_tick("event_seconds", tick)).alias("message_tick")))
    payments = (feed.where(F.col("record_type") == "payment")
                .select("patient_id", to_tick("event_seconds", tick).alias("tick")))
    return next_event_after(messages, payments, ["patient_id"], "message_tick", "tick", "payment_tick")


def channel_effectiveness(feed: DataFrame, tick: int = TICK_SECONDS) -> DataFrame:
    """Per channel: mean ticks from each patient's last message to their next payment over paying
    pairs, with the numbers of paying and non-paying pairs."""
    pairs = payment_after_message(feed, tick)
    return pairs.groupBy("channel_type").agg(
        F.avg(F.col("payment_tick") - F.col("message_tick")).cast("double").alias("effectiveness"),
        F.count("payment_tick").cast("bigint").alias("paying_pairs"),
        F.count_if(F.col("payment_tick").isNull()).cast("bigint").alias("non_paying_pairs"),
    )


def open_bills(feed: DataFrame) -> DataFrame:
    """Bills that their patient's payments don't cover: ``record_id``, ``patient_id``, ``billed_seconds``, ``amount`` and
    ``open_amount``, the part still owed.

    All payments of a patient together settle the bills in order of time, then record id, each in full before the
    next. Bills and payments need an amount above 0. Records that differ only in their id are copies; the one with
    the smallest id counts. A patient's payments come first in the running balance, as one negative amount, so
    no bill is joined with payments and a patient with very many bills is cut over tasks.
    """
    same = [c for c in feed.columns if c != "record_id"]
    records = feed.groupBy(*same).agg(F.min("record_id").alias("record_id")).where("amount > 0")
    bills = records.where(F.col("record_type") == "bill").select("patient_id", "event_seconds", "record_id", "amount", F.col("amount").alias("_due"))
    paid = records.where(F.col("record_type") == "payment").groupBy("patient_id").agg((-F.sum("amount")).alias("_due"))
    balance = running(bills.unionByName(paid, allowMissingColumns=True), ["patient_id"],
                      [F.col("event_seconds").asc_nulls_first(), F.col("record_id").asc_nulls_first()], "_due", "sum", "_before")
    owed = F.least("amount", F.col("amount") + F.coalesce("_before", F.lit(0)))
    return balance.where(F.col("record_id").isNotNull() & (owed > 0)).select(
        "record_id", "patient_id", F.col("event_seconds").alias("billed_seconds"), "amount", owed.cast("decimal(28,6)").alias("open_amount"))


def billing_open_bills(spark: SparkSession, root: str) -> DataFrame:
    return open_bills(table(spark, root, "billing_feed"))


def payment_after_message_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_after_message(table(spark, root, "billing_feed"))


def channel_effectiveness_query(spark: SparkSession, root: str) -> DataFrame:
    return channel_effectiveness(table(spark, root, "billing_feed"))


# Reference SQL (DuckDB) for each query above.
_PAIRS = """
WITH m AS (SELECT patient_id, channel_type, max(event_seconds // 10000) AS message_tick FROM billing_feed
           WHERE record_type = 'communication' AND channel_type IS NOT NULL GROUP BY 1, 2),
p AS (SELECT patient_id, event_seconds // 10000 AS tick FROM billing_feed WHERE record_type = 'payment')
SELECT m.patient_id, m.channel_type, CAST(m.message_tick AS BIGINT) AS message_tick,
       CAST((SELECT min(tick) FROM p WHERE p.patient_id = m.patient_id AND p.tick > m.message_tick) AS BIGINT)
         AS payment_tick
FROM m"""

PAYMENT_AFTER_MESSAGE_SQL = _PAIRS

CHANNEL_EFFECTIVENESS_SQL = f"""
SELECT channel_type, CAST(avg(payment_tick - message_tick) AS DOUBLE) AS effectiveness,
       CAST(count(payment_tick) AS BIGINT) AS paying_pairs,
       CAST(count(*) FILTER (WHERE payment_tick IS NULL) AS BIGINT) AS non_paying_pairs
FROM ({_PAIRS}) GROUP BY 1
"""

BILLING_OPEN_BILLS_SQL = """
WITH r AS (SELECT min(record_id) AS record_id, patient_id, record_type, amount, event_seconds FROM billing_feed
           GROUP BY patient_id, record_type, channel_type, amount, event_seconds HAVING amount > 0),
p AS (SELECT patient_id, sum(amount) AS paid FROM r WHERE record_type = 'payment' GROUP BY 1),
b AS (SELECT *, sum(amount) OVER (PARTITION BY patient_id ORDER BY event_seconds, record_id) AS billed FROM r WHERE record_type = 'bill')
SELECT record_id, b.patient_id, event_seconds AS billed_seconds, amount, CAST(least(amount, billed - coalesce(paid, 0)) AS DECIMAL(28,6)) AS open_amount
FROM b LEFT JOIN p ON b.patient_id = p.patient_id WHERE billed > coalesce(paid, 0)
"""
