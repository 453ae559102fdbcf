"""Hourly usage counts that are kept up to date as log files arrive.

``load_new_files`` takes the log as it is and counts only files that no earlier load has seen. Counts are stored by
day, and a load rewrites just the days that its files have events of: each gets a new version, the old counts
plus the new ones. A load becomes visible when its rows are added to the log of loads, its last step. Readers take
the latest logged version of each day, so they never see half a load, and one that stopped on the way
leaves no trace in the counts and is simply run again. Versions that were replaced stay until someone removes them.
Loads must run one after another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import hour_floor
from quarry.plans.metering import PARSED_LINES_SQL, parse_lines
from quarry.session import new_folder
from quarry.tables import append_to_log, read_if_written, store, table

LOG_SCHEMA = "load int, folder string, source_file string, day date, new_events bigint, day_events bigint"
COUNT_SCHEMA = "customer_id string, hour timestamp_ntz, events bigint"


def load_log(spark: SparkSession, store_path: str) -> DataFrame:
    """A row per load, file and day with the file's valid lines of that day (``new_events``) and those of all files up
    to it (``day_events``). Lines that aren't valid have a row without a day, so every file is in the log."""
    return read_if_written(spark, f"{store_path}/log", LOG_SCHEMA)


def stored_counts(spark: SparkSession, store_path: str, days: list | None = None) -> DataFrame:
    """The hourly counts per customer after the last load, of all days or of ``days``. Only their folders are read."""
    log = load_log(spark, store_path).where("day is not null")
    latest = log.groupBy("day").agg(F.max_by("folder", "load").alias("folder")).collect()
    folders = [f"{r['folder']}/hourly/day={r['day']}" for r in latest if days is None or r["day"] in days]
    return spark.read.schema(COUNT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], COUNT_SCHEMA)


def load_new_files(lines: DataFrame, store_path: str) -> None:
    """Count the lines of all files that aren't in the store yet, in the order of their names."""
    spark, store_path = lines.sparkSession, store_path.rstrip("/")
    log = load_log(spark, store_path)
    known = log.select("source_file").distinct()
    parsed = parse_lines(lines.join(known, "source_file", "left_anti"))
    valid = F.col("outcome") == "valid"
    folder = f"{store_path}/load-{uuid.uuid4().hex}"
    # Invalid lines fall into one group per file, so that files without a valid line are logged, too.
    new = store(parsed.groupBy("source_file", F.when(valid, F.col("customer_id")).alias("customer_id"), F.when(valid, hour_floor("event_time")).alias("hour"))
                .agg(F.count_if(valid).alias("events")), f"{folder}/new")
    per_day = new.groupBy("source_file", F.to_date("hour").alias("day")).agg(F.sum("events").alias("new_events"))
    days = {r["day"] for r in per_day.select("day").distinct().collect()}
    if not days:
        return
    both = stored_counts(spark, store_path, list(days)).unionByName(new.where("hour is not null").select("customer_id", "hour", "events"))
    counts = both.groupBy("customer_id", "hour").agg(F.sum("events").alias("events")).withColumn("day", F.to_date("hour"))
    counts.hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/hourly")
    before = log.groupBy(F.col("day").alias("of_day")).agg(F.sum("new_events").alias("before"))
    so_far = F.sum("new_events").over(Window.partitionBy("day").orderBy("source_file")) + F.coalesce("before", F.lit(0))
    number = (log.agg(F.max("load")).first()[0] or 0) + 1
    append_to_log(per_day.join(before, F.col("day") == F.col("of_day"), "left").select(
        F.lit(number).alias("load"), F.lit(folder).alias("folder"), "source_file", "day", "new_events", so_far.alias("day_events")), f"{store_path}/log")


def usage_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The log of loads after the files of ``usage_lines`` arrived in two deliveries, the second with the first one's
    files still in place. The store lies in a new folder under the checkpoint root."""
    lines, store_path = table(spark, root, "usage_lines"), new_folder(spark, "usage-store")
    files = sorted(r["source_file"] for r in lines.select("source_file").distinct().collect())
    if files:
        load_new_files(lines.where(F.col("source_file") <= files[len(files) // 2]), store_path)
    load_new_files(lines, store_path)
    return load_log(spark, store_path).where("day is not null").select("source_file", "day", "new_events", "day_events")


# Reference SQL (DuckDB) for the query above.
USAGE_INCREMENTAL_LOAD_SQL = f"""
WITH n AS (SELECT source_file, CAST(t AS DATE) AS day, count(*) AS new_events FROM ({PARSED_LINES_SQL}) JOIN usage_lines USING (line_id)
           WHERE outcome = 'valid' GROUP BY 1, 2)
SELECT *, CAST(sum(new_events) OVER (PARTITION BY day ORDER BY source_file) AS BIGINT) AS day_events FROM n
"""
