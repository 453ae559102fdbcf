"""Incremental binge summary: binge days and consecutive binge-day pairs per customer, kept up
to date from viewing sessions arriving as a stream, late and out of order.

Sessions with null minutes are ignored and repeated sessions are dropped (streaming
deduplication on ``session_id``, its state bounded by the watermark). Per customer, the state
holds the open days as (day, sessions, shortest session); a day is folded into running totals
once the watermark has passed its end, since no later session can change it. So the state per
customer stays bounded by the lateness window, however long the stream runs. Each micro-batch
emits the updated customers' totals; the sink keeps every batch in its own folder, written
idempotently, and ``final_summary`` takes each customer's latest row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType)

from quarry.functions import wall_clock_to_instant
from quarry.plans.viewing import MIN_MINUTES, MIN_SESSIONS
from quarry.session import new_folder, ship_by_value, with_state_partitions
from quarry.tables import table_stream

SESSION_SCHEMA = StructType([
    StructField("session_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("minutes", IntegerType()),
    StructField("received_at", TimestampNTZType()),
    StructField("device", StringType()),
])
LATENESS = "604800001 milliseconds"  # a session exactly seven days behind is still in time

OUTPUT_SCHEMA = "customer_id long, binge_days long, consecutive_pairs long"
# Open days as parallel arrays, plus totals of the days already folded in.
STATE_SCHEMA = ("days array<int>, counts array<int>, mins array<int>, "
                "final_binge long, final_pairs long, last_final_day int, last_final_binge boolean")

_MS_PER_DAY = 86_400_000


def _summarise(key, batches: Iterator[pd.DataFrame], state: GroupState,
               min_minutes: int = MIN_MINUTES, min_sessions: int = MIN_SESSIONS) -> Iterator[pd.DataFrame]:
    if state.exists:
        days, counts, mins, fb, fp, lfd, lfb = state.get
        open_days = {int(d): [int(c), int(m)] for d, c, m in zip(days, counts, mins)}
    else:
        open_days, fb, fp, lfd, lfb = {}, 0, 0, None, False
    for pdf in batches:
        for d, n, m in pdf.groupby("day")["minutes"].agg(["size", "min"]).itertuples():
            before, shortest = open_days.get(d, (0, m))
            open_days[int(d)] = [before + int(n), min(shortest, int(m))]

    def is_binge(d: int) -> bool:
        c, m = open_days[d]
        return c >= min_sessions and m >= min_minutes

    # Fold days that the watermark has closed: no session of them can still arrive.
    watermark_ms = state.getCurrentWatermarkMs()
    closed_before = watermark_ms // _MS_PER_DAY if watermark_ms and watermark_ms > 0 else None
    prev_day, prev_binge = lfd, lfb
    for d in sorted(open_days):
        if closed_before is None or d >= closed_before:
            break
        b = is_binge(d)
        if b:
            fb += 1
            if prev_binge and prev_day is not None and d == prev_day + 1:
                fp += 1
        prev_day, prev_binge = d, b
        del open_days[d]
    lfd, lfb = prev_day, prev_binge

    binge, pairs = fb, fp
    for d in sorted(open_days):
        b = is_binge(d)
        if b:
            binge += 1
            if prev_binge and prev_day is not None and d == prev_day + 1:
                pairs += 1
        prev_day, prev_binge = d, b

    ordered = sorted(open_days)
    state.update((ordered, [open_days[d][0] for d in ordered], [open_days[d][1] for d in ordered],
                  fb, fp, lfd, lfb))
    yield pd.DataFrame({"customer_id": [int(key[0])], "binge_days": [binge], "consecutive_pairs": [pairs]})


def binge_summary_stream(sessions: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming per-customer binge totals in update mode."""
    ship_by_value(sys.modules[__name__])
    known = (sessions.where(F.col("minutes").isNotNull())
             .withColumn("event_time", wall_clock_to_instant("started_at"))
             .withWatermark("event_time", lateness)
             .dropDuplicates(["session_id", "event_time"]))
    days = known.select("customer_id", F.date_diff(F.to_date("started_at"), F.lit("1970-01-01").cast("date"))
                        .alias("day"), "minutes", "event_time")
    return days.groupBy("customer_id").applyInPandasWithState(
        _summarise, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)


def run(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS,
        state_partitions: int | None = None) -> None:
    """Process everything available in the streaming ``source`` (then stop); each micro-batch's
    updates go to ``<sink>/batch=<id>``, overwritten if a retried batch writes it again.
    ``state_partitions`` (default: ``spark.sql.shuffle.partitions``) fixes the number of state-store
    partitions when the checkpoint is first created."""
    stream = binge_summary_stream(source, lateness)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    with_state_partitions(spark, state_partitions, lambda: writer.start().awaitTermination())


def final_summary(spark: SparkSession, sink: str) -> DataFrame:
    """Each customer's latest emitted totals."""
    out = spark.read.schema(OUTPUT_SCHEMA + ", batch long").parquet(sink)
    latest = out.groupBy("customer_id").agg(
        F.max_by(F.struct("binge_days", "consecutive_pairs"), "batch").alias("r"))
    return latest.select("customer_id", F.col("r.binge_days").alias("binge_days"),
                         F.col("r.consecutive_pairs").alias("consecutive_pairs"))


def binge_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over ``<root>/viewing_sessions.parquet`` into a fresh folder under the
    checkpoint root and return the final per-customer totals."""
    work = new_folder(spark, "binge-stream")
    sink, checkpoint = f"{work}/summary", f"{work}/checkpoint"
    run(spark, table_stream(spark, root, "viewing_sessions", SESSION_SCHEMA), sink, checkpoint)
    return final_summary(spark, sink)
