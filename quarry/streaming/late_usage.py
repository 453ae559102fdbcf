"""Late lines of the usage log: found while the log is read as a stream, kept in a side table, and added to the
hours they belong to.

The hourly stream (``quarry.streaming.usage``) may drop a line that is more than ``lateness`` behind the latest time
before it. Here the same log is read in the order of ``line_id``, and a line is late by that rule exactly, whatever
the micro-batches: each batch starts from the latest time that the batches before it have seen. A batch writes its late
lines and its hourly counts, on time and late apart, to a folder of its own. Its last step is a row in the log
of batches. A batch that is delivered again after a stop finds its row and does nothing, so each line counts once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import hour_floor
from quarry.operators import running
from quarry.plans.metering import PARSED_LINES_SQL, parse_lines
from quarry.session import new_folder
from quarry.streaming.usage import LINE_SCHEMA
from quarry.tables import append_to_log, read_if_written, store, table_stream

LATENESS = dt.timedelta(hours=48)
LOG_SCHEMA = "batch bigint, folder string, latest timestamp_ntz"
LATE_SCHEMA = "line_id bigint, customer_id string, event_time timestamp_ntz, line string"
COUNT_SCHEMA = "customer_id string, hour timestamp_ntz, on_time_events bigint, late_events bigint, latest timestamp_ntz"


def flag_late(valid: DataFrame, latest: str | None = None, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """``valid`` lines with ``late``: whether their ``event_time`` is more than ``lateness`` before the latest one among
    smaller ``line_id``s and ``latest``, the latest time so far."""
    so_far = F.greatest(F.col("before"), F.lit(latest).cast("timestamp_ntz"))
    return running(valid, [], ["line_id"], "event_time", "max").withColumn(
        "late", F.coalesce(F.col("event_time") < so_far - F.lit(lateness), F.lit(False))).drop("before")


def add_batch(lines: DataFrame, batch: int, out: str, lateness: dt.timedelta = LATENESS) -> None:
    """Store the late lines and hourly counts of one micro-batch, unless an earlier delivery did."""
    spark = lines.sparkSession
    log = read_if_written(spark, f"{out}/batches", LOG_SCHEMA)
    done = log.agg(F.max(F.col("batch") == batch).alias("this"), F.max(F.when(F.col("batch") < batch, F.col("latest"))).alias("latest")).first()
    if done["this"]:
        return
    folder = f"{out}/batch-{uuid.uuid4().hex}"
    valid = parse_lines(lines).where(F.col("outcome") == "valid").select("line_id", "customer_id", "event_time", "line")
    flagged = flag_late(valid, done["latest"] and str(done["latest"]), lateness)
    flagged.where("late").drop("late").write.parquet(f"{folder}/late")
    counts = store(flagged.groupBy("customer_id", hour_floor("event_time").alias("hour")).agg(
        F.count_if(~F.col("late")).alias("on_time_events"), F.count_if("late").alias("late_events"), F.max("event_time").alias("latest")), f"{folder}/hourly")
    append_to_log(counts.agg(F.lit(batch).cast("bigint").alias("batch"), F.lit(folder).alias("folder"), F.max("latest").alias("latest")), f"{out}/batches")


def run(source: DataFrame, out: str, checkpoint: str, lateness: dt.timedelta = LATENESS) -> None:
    """Process everything available in the streaming ``source``, which delivers lines in the order of ``line_id``."""
    stream = source.writeStream.foreachBatch(lambda lines, batch: add_batch(lines, batch, out, lateness))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _stored(spark: SparkSession, out: str, part: str, schema: str) -> DataFrame:
    folders = [r["folder"] for r in read_if_written(spark, f"{out}/batches", LOG_SCHEMA).collect()]
    return spark.read.schema(schema).parquet(*[f"{f}/{part}" for f in folders]) if folders else spark.createDataFrame([], schema)


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """The side table: every late line so far."""
    return _stored(spark, out, "late", LATE_SCHEMA)


def corrected_hours(spark: SparkSession, out: str) -> DataFrame:
    """Hourly counts with the late lines added: ``on_time_events``, ``late_events`` and ``events``, their sum."""
    hours = _stored(spark, out, "hourly", COUNT_SCHEMA).groupBy("customer_id", "hour").agg(
        F.sum("on_time_events").alias("on_time_events"), F.sum("late_events").alias("late_events"))
    return hours.withColumn("events", F.col("on_time_events") + F.col("late_events"))


def usage_late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The hours of ``usage_lines`` that late lines belong to, after the whole log was read as a stream."""
    out = new_folder(spark, "usage-late")
    run(table_stream(spark, root, "usage_lines", LINE_SCHEMA), out, f"{out}/checkpoint")
    return corrected_hours(spark, out).where("late_events > 0")


# Reference SQL (DuckDB) for the query above.
USAGE_LATE_CORRECTIONS_SQL = f"""
WITH v AS (SELECT f1 AS customer_id, date_trunc('hour', t) AS hour,
             coalesce(t < max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR, false) AS late
           FROM ({PARSED_LINES_SQL}) WHERE outcome = 'valid')
SELECT customer_id, hour, count(*) FILTER (WHERE NOT late) AS on_time_events, count(*) FILTER (WHERE late) AS late_events, count(*) AS events
FROM v GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
"""
