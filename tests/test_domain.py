"""Domain rules on small tables built here: routes, ledger, prices, collisions, photos, trades."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import arrivals, collisions, ledger, photos, prices, routes, trades

FLIGHT_SCHEMA = ("flight_id long, departure_airport string, arrival_airport string, "
                 "actual_departure_datetime timestamp_ntz, actual_arrival_datetime timestamp_ntz, distance_miles int")


def flights_2022(spark):
    rows, fid = [], 0
    start = dt.datetime(2022, 1, 1, 8, 0)
    for day in range(365):
        d = start + dt.timedelta(days=day)
        fid += 1
        rows.append((fid, "AAA", "BBB", d, d + dt.timedelta(hours=2), 500))          # daily
        for h in (0, 6):
            fid += 1
            rows.append((fid, "CCC", "DDD", d + dt.timedelta(hours=h), d + dt.timedelta(hours=h + 1), 300))  # twice daily
        if d.weekday() == 2:
            fid += 1
            rows.append((fid, "EEE", "FFF", d, d + dt.timedelta(hours=3), 900))      # weekly
        if d.weekday() in (1, 4):
            for dep, arr in (("GGG", "HHH"), ("HHH", "GGG")):
                fid += 1
                rows.append((fid, dep, arr, d, d + dt.timedelta(hours=1), 200))       # twice weekly, both ways
    rows.append(rows[0])  # an exact repeat counts once
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def pairs(df):
    return sorted((r[0], r[1]) for r in df.collect())


def test_twice_daily_and_twice_weekly_routes(spark):
    legs = flights_2022(spark)
    assert pairs(routes.twice_daily(legs)) == [("CCC", "DDD")]
    # The daily route flies twice in the partial first week of 2022 (Sat, Sun) and is not flagged.
    assert pairs(routes.twice_weekly(legs)) == [("GGG", "HHH"), ("HHH", "GGG")]


def test_three_flights_on_a_day_do_not_flag(spark):
    base = dt.datetime(2022, 3, 1, 6)
    rows = [(i, "X", "Y", base + dt.timedelta(hours=i), None, 10) for i in range(3)]
    legs = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    assert pairs(routes.twice_daily(legs)) == []


def test_schedule_says_all_for_seven_weekdays(spark):
    legs = flights_2022(spark)
    sched = {(r[0], r[1]): tuple(r)[2:] for r in routes.schedule(legs).collect()}
    assert sched[("AAA", "BBB")] == ("All", "08:00:00", "10:00:00", 500)
    assert sched[("EEE", "FFF")] == ("Wed", "08:00:00", "11:00:00", 900)
    assert ("CCC", "DDD") not in sched


def page(page_no, records):
    return json.dumps({"page": page_no, "total_pages": 1, "data": records})


def rec(i, user, ts, kind, amount, name="n"):
    return {"id": i, "userId": user, "userName": name, "timestamp": ts, "txnType": kind, "amount": amount}


def test_ledger_latest_successful_fetch_and_last_write(spark):
    # Made-up API responses: page 0 fetched twice (the later fetch wins), a failed fetch of page 1
    # followed by its retry, and one body that is not JSON.
    pages = spark.createDataFrame([
        (1, 0, 200, page(0, [rec(1, 7, 100, "credit", "$1,000.00")])),
        (2, 0, 200, page(0, [rec(1, 7, 100, "credit", "$10.00"), rec(2, 7, 200, "Debit", "-$2.50", "m")])),
        (3, 1, 503, "busy"),
        (4, 1, 200, page(1, [rec(3, 7, 200, "debit", "$4.00", "last"), rec(4, 8, 300, "refund", "$9.00", "z"),
                             rec(5, 8, 300, "CREDIT", "USD 3.00")])),
        (5, 2, 200, "not json"),
    ], "fetch_id long, page_no int, http_status int, body string")
    txns = ledger.transactions(pages)
    assert txns.count() == 5
    amounts = sorted((r["page_no"], r["position"], r["amount"]) for r in txns.collect())
    assert amounts[:2] == [(0, 0, Decimal("10.000000")), (0, 1, Decimal("2.500000"))]
    bal = {r["user_id"]: (r["user_name"], r["balance"]) for r in ledger.balances(txns).collect()}
    # User 7: credit 10, and at time 200 the later debit of 4 replaces the debit of 2.50.
    assert bal == {7: ("last", Decimal("6.00"))}
    dup = [tuple(r) for r in ledger.duplicate_postings(txns).collect()]
    assert dup == [(7, 200, 2, Decimal("-4.000000"))]
    bad = [(r["txn_id"], r["amount_text"]) for r in ledger.unparsed_amounts(txns).collect()]
    assert bad == [(5, "USD 3.00")]


def test_monthly_extremes_earliest_date_on_ties(spark):
    bars = spark.createDataFrame([
        (dt.date(2020, 1, 5), 10.0, 1), (dt.date(2021, 1, 3), 10.0, 1), (dt.date(2020, 1, 9), 2.0, 5),
        (dt.date(2022, 1, 1), 2.0, 7), (dt.date(2020, 2, 1), None, 3),
    ], "date date, close double, volume long")
    got = [tuple(r) for r in prices.monthly_extremes(bars).collect()]
    assert got == [(1, 10.0, dt.date(2020, 1, 5), 2.0, dt.date(2020, 1, 9))]
    means = {r["month"]: (r["mean_close"], r["mean_volume"]) for r in prices.monthly_means(bars).collect()}
    assert means == {1: (6.0, 4.0), 2: (None, 3.0)}


def test_collision_listed_with_two_totals_counts_twice(spark):
    crashes = spark.createDataFrame([
        (1, 1, 0, 0, 0), (1, 1, 0, 0, 0), (1, 3, 0, 0, 0), (2, 0, 0, 0, 0), (3, None, 1, 0, 0), (4, 2, 0, 0, 0),
    ], "collision_id long, persons_injured int, pedestrians_killed int, cyclists_killed int, motorists_killed int")
    assert collisions.mean_casualties(crashes).collect()[0][0] == 2.0


def test_photo_numbers_pad_to_city_size(spark):
    base = dt.datetime(2016, 1, 1, 10)
    rows = [(i, " Miami" if i % 2 else "Miami", base + dt.timedelta(minutes=(17 * i) % 23), "jpg") for i in range(12)]
    cat = spark.createDataFrame(rows, "position long, c string, time timestamp_ntz, extension string").withColumn(
        "city", F.trim("c")).drop("c")
    names = {r["position"]: r["new_name"] for r in photos.assign_names(cat).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    for n, r in enumerate(ordered, start=1):
        assert names[r[0]] == f"Miami_{n:02d}.jpg"


def test_airline_usage_counts_null_as_zero(spark):
    recs = spark.createDataFrame([(1, "A", "B2"), (1, "A", "B2"), (2, None, "B2"), (None, "A", "F1")],
                                 "cicid long, airline string, visatype string")
    assert sorted((tuple(r) for r in arrivals.airline_usage(recs).collect()), key=repr) == [("A", 2), (None, 0)]
    assert sorted((tuple(r) for r in arrivals.by_visa(recs).collect()), key=repr) == [("B2", 2), ("F1", 0)]


def test_cleaning_keeps_rows_sharing_an_id(spark):
    cols = trades.TRADE_COLUMNS
    base = [1, "S", "buy", dt.date(2023, 1, 2), "10:00:00", 1.0, 5, "USD", 0.1, ""]
    other = list(base)
    other[2] = "sold"
    with_null = list(base)
    with_null[9] = None
    df = spark.createDataFrame([tuple(base), tuple(base), tuple(other), tuple(with_null)],
                               "trade_id long, stock_symbol string, trade_type string, trade_date date, trade_time string, "
                               "trade_price double, trade_volume long, trade_currency string, trade_fee double, "
                               "trade_notes string")
    assert trades.clean(df).count() == 2
    assert [c for c in trades.clean(df).columns] == cols


def test_photo_list_from_text_lines(spark, scratch):
    import os

    from quarry import sources

    # A made-up photo list: file name, city, time; one exact tie in time, names with several dots.
    lines = [
        "pier.v2.jpg, Lisbon, 2020-05-01 10:00:00",
        "tram.png, Porto, 2020-05-01 09:00:00",
        "castle.jpeg, Lisbon, 2020-05-01 08:00:00",
        "bridge.jpg, Porto, 2020-05-02 09:00:00",
        "square.png, Lisbon, 2020-05-01 10:00:00",
    ]
    path = os.path.join(scratch, "photos.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = sources.read_lines(spark, path)
    parts = F.split("line", ", ")
    cat = raw.select(
        F.struct("file", "offset", "line_no").alias("position"),
        F.trim(F.get(parts, 1)).alias("city"),
        F.to_timestamp_ntz(F.get(parts, 2)).alias("time"),
        F.element_at(F.split(F.get(parts, 0), r"\."), -1).alias("extension"),
    )
    named = photos.assign_names(cat)
    ordered = [r["new_name"] for r in named.orderBy("position").collect()]
    assert ordered == ["Lisbon_2.jpg", "Porto_1.png", "Lisbon_1.jpeg", "Porto_2.jpg", "Lisbon_3.png"]
