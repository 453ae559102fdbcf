"""Incremental hourly usage: the metering job over the usage log read as a stream.

Valid lines (same rules as ``quarry.plans.metering``) are counted per customer and one-hour
event-time window, with a watermark of ``lateness`` behind the latest valid time seen. A line
older than the watermark may be dropped; no other line is. Windows are appended to the sink
once the watermark passes their end, so each hour is emitted exactly once. The checkpoint holds
the open windows and the source offsets, so a stopped query restarts without losing or
recounting lines. After the source is exhausted, ``final_counts`` adds the still-open windows,
read back from the checkpoint's state store, to the emitted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions import instant_to_wall_clock, wall_clock_to_instant
from quarry.plans.metering import parse_lines
from quarry.session import new_folder, with_state_partitions
from quarry.tables import read_if_written, table_stream

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("line", StringType()),
])
LATENESS = "48 hours"


def hourly_usage_stream(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming counts of valid lines per customer and hour, emitted when the hour closes."""
    valid = (parse_lines(lines).where(F.col("outcome") == "valid")
             .select("customer_id", wall_clock_to_instant("event_time").alias("event_time")))
    counts = (valid.withWatermark("event_time", lateness)
              .groupBy("customer_id", F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("events")))
    return counts.select("customer_id", instant_to_wall_clock("window.start").alias("hour"),
                         F.col("events").cast("bigint"))


def run(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS,
        state_partitions: int | None = None) -> None:
    """Process everything available in the streaming ``source`` (then stop), appending closed
    hours to ``sink``. ``state_partitions`` (default: ``spark.sql.shuffle.partitions``) fixes the number
    of state-store partitions when the checkpoint is first created."""
    stream = hourly_usage_stream(source, lateness)
    writer = (stream.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    with_state_partitions(spark, state_partitions, lambda: writer.start().awaitTermination())


def final_counts(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Emitted hours plus the hours still open in the checkpoint's state."""
    emitted = read_if_written(spark, sink, "customer_id string, hour timestamp_ntz, events bigint")  # missing until an hour closes
    state = spark.read.format("statestore").load(checkpoint)
    open_hours = state.select(F.col("key.customer_id").alias("customer_id"),
                              instant_to_wall_clock("key.window.start").alias("hour"),
                              F.col("value.count").cast("bigint").alias("events"))
    return emitted.unionByName(open_hours)


def usage_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over ``<root>/usage_lines.parquet`` into a fresh folder under the
    checkpoint root, and return the final hourly counts."""
    work = new_folder(spark, "usage-hourly-stream")
    sink, checkpoint = f"{work}/hourly", f"{work}/checkpoint"
    run(spark, table_stream(spark, root, "usage_lines", LINE_SCHEMA), sink, checkpoint)
    return final_counts(spark, sink, checkpoint)
