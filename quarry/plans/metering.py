"""Usage-metering job: validate raw CSV usage lines, count valid events per customer and
wall-clock hour, report rejected lines by reason, look up one customer's hours, and export one
nested JSON document per customer.

Input: ``usage_lines`` (line_id, source_file, line). A good line is the CSV record
``customer_id,event_type,transaction_id,timestamp``. Rules, checked in order, give each line its
outcome: ``bad_width`` (not exactly 4 fields), ``bad_event_type`` (field 2 not 6 characters),
``test_transaction`` (field 3 exactly ``%test%``), ``bad_customer_id`` (field 1 not 32 lower-case
hex digits), ``bad_time`` (field 4 not a real ``yyyy-MM-dd[ T]HH:mm:ss[.f][Z|±HH:mm]`` time);
otherwise ``valid``. Hours are wall-clock: an offset is ignored, not applied. Nothing is
deduplicated: a repeated line counts each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import hour_floor, hour_text, is_hex_id, wall_clock_time
from quarry.operators import reject_summary, top_k, validate
from quarry.session import new_folder, stored
from quarry.tables import store, table

# The explicit all-string schema of a usage record; ``_corrupt`` flags lines that do not have
# exactly four fields.
RECORD_SCHEMA = "customer_id STRING, event_type STRING, transaction_id STRING, timestamp STRING, _corrupt STRING"
CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "sep": ",", "quote": '"',
               "escape": '"'}

TEST_TRANSACTION = "%test%"
EVENT_TYPE_LENGTH = 6


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line as one CSV record and attach ``outcome`` and the wall-clock ``event_time``.

    The parsed record and the parsed time are produced by generators (``inline`` of a
    one-element array). A filter on ``outcome`` then stays above them, so the CSV parser and the
    time parser run once per line instead of once per reference in the pushed-down condition.
    """
    rec = lines.select("*", F.inline(F.array(F.from_csv(F.col(line_col), RECORD_SCHEMA, CSV_OPTIONS))))
    rec = rec.withColumnRenamed("timestamp", "event_text")
    rec = rec.select("*", F.inline(F.array(F.struct(wall_clock_time("event_text").alias("event_time")))))
    rules: list[tuple[str, Column]] = [
        ("bad_width", (F.coalesce(F.length(line_col), F.lit(0)) > 0) & F.col("_corrupt").isNull()),
        ("bad_event_type", F.length(F.coalesce("event_type", F.lit(""))) == EVENT_TYPE_LENGTH),
        ("test_transaction", F.coalesce(F.col("transaction_id"), F.lit("")) != TEST_TRANSACTION),
        ("bad_customer_id", is_hex_id(F.coalesce("customer_id", F.lit("")))),
        ("bad_time", F.col("event_time").isNotNull()),
    ]
    return validate(rec, rules, reason_col="outcome").drop("_corrupt")


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Valid events per customer and hour (``timestamp_ntz``); hours without events have no row.

    A partial aggregate combines each task's lines before the shuffle, so a customer holding a
    large share of the log sends at most one row per hour per task.
    """
    valid = parse_lines(lines).where(F.col("outcome") == "valid")
    return (valid.groupBy("customer_id", hour_floor("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events")))


def rejects(lines: DataFrame) -> DataFrame:
    """Line count per validation outcome (``valid`` included); the counts sum to the line count."""
    return reject_summary(parse_lines(lines), "outcome")


def window_lookup(hourly: DataFrame, customer: Column | str, start: str, end: str) -> DataFrame:
    """One customer's hours between ``start`` and ``end``, both floored to the hour, inclusive."""
    cust = F.lit(customer) if isinstance(customer, str) else customer
    lo = hour_floor(F.lit(start).cast("timestamp_ntz"))
    hi = hour_floor(F.lit(end).cast("timestamp_ntz"))
    return (hourly.where((F.col("customer_id") == cust) & F.col("hour").between(lo, hi))
            .select("hour", "events"))


def busiest_customer(hourly: DataFrame) -> DataFrame:
    """One row: the customer with the most valid events (ties: smallest id text)."""
    totals = hourly.groupBy("customer_id").agg(F.sum("events").alias("_n"))
    return top_k(totals, [F.col("_n").desc()], 1, [F.col("customer_id")]).select("customer_id")


def lookup_busiest(hourly: DataFrame, start: str, end: str) -> DataFrame:
    """``window_lookup`` for the busiest customer, found and applied inside one plan (the
    one-row customer table is broadcast)."""
    lo = hour_floor(F.lit(start).cast("timestamp_ntz"))
    hi = hour_floor(F.lit(end).cast("timestamp_ntz"))
    chosen = F.broadcast(busiest_customer(hourly))
    return (hourly.where(F.col("hour").between(lo, hi)).join(chosen, "customer_id", "left_semi")
            .select("hour", "events"))


def customer_documents(hourly: DataFrame) -> DataFrame:
    """One compact JSON document per customer: ``{"<customer>": {"<hour>": count, ...}}`` with
    hours written ``yyyy-MM-dd HH:00:00`` in ascending order.

    Each customer's document holds one entry per hour, so its size is bounded by the time span,
    not by the customer's number of events.
    """
    entries = hourly.select("customer_id", F.struct(hour_text("hour").alias("k"),
                                                    F.col("events").alias("v")).alias("e"))
    per_customer = entries.groupBy("customer_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    doc = F.to_json(F.create_map(F.col("customer_id"), F.map_from_entries("es")))
    return per_customer.select("customer_id", doc.alias("document"))


def write_documents(hourly: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the customers' documents as text, one per line, and return them as stored."""
    customer_documents(hourly).select("document").write.mode(mode).text(path)
    lines = hourly.sparkSession.read.text(path)
    return lines.select(F.json_object_keys("value")[0].alias("customer_id"), F.col("value").alias("document"))


def run_job(lines: DataFrame, out: str) -> DataFrame:
    """The whole metering job: writes ``<out>/hourly`` (Parquet, partitioned by day),
    ``<out>/rejects`` (Parquet) and ``<out>/documents`` (text, one JSON document per line), and
    returns the stored hourly counts.

    The parsed lines are written once to ``<out>/parsed`` and read back, so the three outputs
    share one validation pass and none recomputes it after an executor loss.
    """
    out = out.rstrip("/")
    parsed = store(parse_lines(lines).select("customer_id", "event_time", "outcome"), f"{out}/parsed")
    valid = parsed.where(F.col("outcome") == "valid")
    hourly = (valid.groupBy("customer_id", hour_floor("event_time").alias("hour"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("events"))).withColumn("day", F.to_date("hour"))
    hourly.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(f"{out}/hourly")
    store(reject_summary(parsed, "outcome"), f"{out}/rejects")
    counts = lines.sparkSession.read.schema(hourly.schema).parquet(f"{out}/hourly").drop("day")
    write_documents(counts, f"{out}/documents")
    return counts


# Parameters of the reference lookup: the busiest customer between these two times.
LOOKUP_START = "2021-03-03 17:30:00"
LOOKUP_END = "2021-03-05 09:00:00"


def usage_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """The hourly counts of the whole job, stored in a new folder under the checkpoint root."""
    return run_job(table(spark, root, "usage_lines"), new_folder(spark, "metering"))


def usage_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return rejects(table(spark, root, "usage_lines"))


def usage_window_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The lookup over hourly counts that are stored first, since it needs them twice."""
    return lookup_busiest(stored(hourly_counts(table(spark, root, "usage_lines")), "hourly-counts"), LOOKUP_START, LOOKUP_END)


def usage_customer_documents(spark: SparkSession, root: str) -> DataFrame:
    """The customers' documents, stored as text in a new folder under the checkpoint root."""
    return write_documents(hourly_counts(table(spark, root, "usage_lines")), new_folder(spark, "documents"))


# Reference SQL (DuckDB) for each query above. A CSV record of exactly four fields is matched by
# a regular expression (quoted fields may hold commas and doubled quotes).
_FIELD = r'''("(?:[^"]|"")*"|[^,"]*)'''
PARSED_LINES_SQL = rf"""
SELECT *,
  CASE WHEN NOT w THEN 'bad_width'
       WHEN length(coalesce(f2, '')) <> 6 THEN 'bad_event_type'
       WHEN coalesce(f3, '') = '%test%' THEN 'test_transaction'
       WHEN NOT regexp_full_match(coalesce(f1, ''), '[0-9a-f]{{32}}') THEN 'bad_customer_id'
       WHEN t IS NULL THEN 'bad_time' ELSE 'valid' END AS outcome
FROM (
  SELECT *, CASE WHEN regexp_full_match(coalesce(f4, ''),
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
            THEN try_strptime(replace(substr(f4, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
  FROM (
    SELECT line_id, w,
      CASE WHEN w THEN regexp_replace(regexp_replace(regexp_extract(line, m, 1), '^"(.*)"$', '\1', 's'), '""', '"', 'g') END AS f1,
      CASE WHEN w THEN regexp_replace(regexp_replace(regexp_extract(line, m, 2), '^"(.*)"$', '\1', 's'), '""', '"', 'g') END AS f2,
      CASE WHEN w THEN regexp_replace(regexp_replace(regexp_extract(line, m, 3), '^"(.*)"$', '\1', 's'), '""', '"', 'g') END AS f3,
      CASE WHEN w THEN regexp_replace(regexp_replace(regexp_extract(line, m, 4), '^"(.*)"$', '\1', 's'), '""', '"', 'g') END AS f4
    FROM (SELECT line_id, line, '^{_FIELD},{_FIELD},{_FIELD},{_FIELD}$' AS m,
                 regexp_full_match(line, '{_FIELD},{_FIELD},{_FIELD},{_FIELD}') AS w FROM usage_lines)))"""

_HOURLY = f"""
SELECT f1 AS customer_id, date_trunc('hour', t) AS hour, CAST(count(*) AS BIGINT) AS events
FROM ({PARSED_LINES_SQL}) WHERE outcome = 'valid' GROUP BY 1, 2"""

USAGE_HOURLY_COUNTS_SQL = _HOURLY

USAGE_REJECT_SUMMARY_SQL = f"SELECT outcome, CAST(count(*) AS BIGINT) AS lines FROM ({PARSED_LINES_SQL}) GROUP BY 1"

USAGE_WINDOW_LOOKUP_SQL = f"""
WITH h AS ({_HOURLY}),
c AS (SELECT customer_id FROM h GROUP BY 1 ORDER BY sum(events) DESC, customer_id LIMIT 1)
SELECT hour, events FROM h WHERE customer_id = (SELECT customer_id FROM c)
  AND hour BETWEEN TIMESTAMP '2021-03-03 17:00:00' AND TIMESTAMP '2021-03-05 09:00:00'
"""

USAGE_CUSTOMER_DOCUMENTS_SQL = f"""
SELECT customer_id, '{{"' || customer_id || '":{{' ||
       string_agg('"' || strftime(hour, '%Y-%m-%d %H:00:00') || '":' || events, ',' ORDER BY hour) || '}}}}' AS document
FROM ({_HOURLY}) GROUP BY 1
"""
