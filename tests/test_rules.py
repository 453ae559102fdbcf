"""Cases worked out by hand for rules that are easy to get almost right."""

from pyspark.sql import functions as F

from quarry.plans import crime, ledger, loyalty, metering, weather
from quarry.streaming import usage, viewing
from quarry.tables import table_stream


def test_share_is_rounded_once(spark):
    members = spark.range(200).select(F.col("id").alias("user_id"), F.when(F.col("id") == 0, "Elite").otherwise("basic").alias("membership_tier"))
    assert loyalty.elite_share(members).collect()[0][0] == 1  # 0.5 rounds up
    members = spark.range(2_000_001).select(F.col("id").alias("user_id"), F.when(F.col("id") < 10_000, "elite").otherwise("basic").alias("membership_tier"))
    assert loyalty.elite_share(members).collect()[0][0] == 0  # 0.49999975 rounds down
    assert loyalty.elite_share(members.limit(0)).collect()[0][0] == 0


def test_blank_line_has_a_bad_width(spark):
    lines = spark.createDataFrame([("",), (None,), ("a,b,c",)], "line string")
    assert {r["outcome"] for r in metering.parse_lines(lines).collect()} == {"bad_width"}


def test_user_without_id_keeps_its_name(spark):
    rows = [(0, 0, "t1", None, "Ann", 5, "credit", "7.00", "7"), (0, 1, "t2", None, "Ann B", 6, "refund", "9.00", "9"),
            (0, 2, "t3", "u", "Bob", 5, "debit", "2.50", "2.5"), (1, 0, "t4", "u", "Bob", 5, "credit", "4.00", "4"),
            (1, 1, "t5", "v", "Cy", 5, "refund", "4.00", "4")]
    txns = spark.createDataFrame(rows, "page_no int, position int, txn_id string, user_id string, user_name string, txn_ms long, "
                                       "txn_type string, amount string, amount_text string").withColumn("amount", F.col("amount").cast("decimal(20,5)"))
    assert {(r[0], r[1], str(r[2])) for r in ledger.balances(txns).collect()} == {(None, "Ann B", "7.00"), ("u", "Bob", "4.00")}


def test_largest_increase_pairs_descriptions_of_a_code(spark):
    def reports(first, n, year, code, text):
        return [(first + i, f"03/01/{year} 12:00:00 AM", code, text) for i in range(n)]

    rows = reports(0, 2, 2020, 1, "A") + reports(10, 4, 2020, 1, "B") + reports(20, 5, 2021, 1, "B") + reports(30, 5, 2021, 1, "A") + \
        reports(40, 9, 2021, 2, "only now") + reports(50, 1, 2020, 3, "C") + reports(60, 4, 2021, 3, "C")
    crimes = spark.createDataFrame(rows, "dr_no long, date_occ string, crm_cd int, crm_cd_desc string")
    assert [tuple(r) for r in crime.largest_increase(crimes).collect()] == [(1, "A", 2, 5, 3)]


def test_backfill_returns_what_it_stored(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def transport(url, *args, **kwargs):
        calls.add(1)
        return 200, "{}"

    windows = spark.createDataFrame([("x", "2024-01-01", "2024-01-30")], "location string, window_start string, window_end string")
    found = weather.backfill(windows, "http://history/{location}", out=f"{scratch}/responses", parallelism=1, transport=transport)
    assert found.count() == 1 and found.count() == 1 and calls.value == 1


def test_streams_read_tables_stored_as_folders(spark, scratch):
    lines = spark.createDataFrame([(i, "f", f"{'a' * 32},INGEST,t{i},2021-03-0{1 + i % 3} 10:00:00") for i in range(12)], usage.LINE_SCHEMA)
    lines.repartition(4).write.parquet(f"{scratch}/usage_lines.parquet")
    lines.coalesce(1).write.parquet(f"{scratch}/other.parquet")
    assert {(r["hour"].day, r["events"]) for r in usage.usage_hourly_stream(spark, scratch).collect()} == {(1, 4), (2, 4), (3, 4)}
    assert table_stream(spark, scratch, "usage_lines", usage.LINE_SCHEMA).isStreaming


def test_session_exactly_seven_days_behind_counts(spark, scratch):
    def write(name, rows):
        df = spark.createDataFrame(rows, "session_id long, customer_id long, s string, minutes int")
        df.select("session_id", "customer_id", F.col("s").cast("timestamp_ntz").alias("started_at"), "minutes",
                  F.col("s").cast("timestamp_ntz").alias("received_at"), F.lit("tv").alias("device")).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def run():
        viewing.run(spark, table_stream(spark, scratch, "viewing", viewing.SESSION_SCHEMA), f"{scratch}/out", f"{scratch}/state")

    write("viewing", [(1, 1, "2024-03-08 12:00:00", 120)])
    run()
    write("viewing", [(2, 1, "2024-03-01 12:00:00", 120), (3, 1, "2024-03-01 12:00:00", 130)])
    run()
    assert [tuple(r) for r in viewing.final_summary(spark, f"{scratch}/out").collect()] == [(1, 1, 0)]
