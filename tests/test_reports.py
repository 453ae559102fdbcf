"""Open bills, large orders, viewing peaks and tiers on small made-up records, worked by hand or by a plain loop."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import billing, ledger, loyalty, trades, viewing


def test_payments_settle_the_oldest_bills_first(spark):
    rng, rows = random.Random(4), []
    for i in range(900):
        kind = rng.choice(["bill", "bill", "payment", "communication"])
        who = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        rows.append((i, who, kind, None, None if rng.random() < 0.05 else Decimal(rng.randint(-1, 40)), rng.randint(0, 60)))
    feed = spark.createDataFrame(rows, "record_id long, patient_id string, record_type string, channel_type string, amount decimal(28,6), event_seconds long")
    want = []
    first = {}
    for r in rows:
        first.setdefault(r[1:], r[0])
    records = sorted((at, i, who, kind, amount) for (who, kind, _, amount, at), i in first.items() if amount is not None and amount > 0)
    for who in ("hot", "a", "b", "c"):
        money = sum(r[4] for r in records if r[2:4] == (who, "payment"))
        for at, i, _, _, amount in (r for r in records if r[2:4] == (who, "bill")):
            paid = min(amount, money)
            money -= paid
            if paid < amount:
                want.append((i, who, at, amount, amount - paid))
    assert sorted(tuple(r) for r in billing.open_bills(feed.repartition(6)).collect()) == sorted(want)


def test_large_orders_lie_above_the_limit_of_their_currency(spark):
    """One currency has nearly all trades, one too few for a row, and one only equal ones."""
    rows = [(i, "USD", i / 7, 3) for i in range(1000)] + [(i, "EUR", float(i), 1) for i in range(99)] + [(i, "JPY", 5.0, 2) for i in range(300)]
    rows += [(1, None, 9e9, 9), (1, "USD", None, 9), (1, "USD", 9e9, None), rows[-1]]
    log = spark.createDataFrame(rows, "trade_id long, trade_currency string, trade_price double, trade_volume long")
    for c in set(trades.TRADE_COLUMNS) - set(log.columns):
        log = log.withColumn(c, F.lit(None).cast("string"))
    found = trades.large_orders(log).collect()
    assert sorted(r["trade_id"] for r in found) == list(range(990, 1000))
    assert {(r["trade_currency"], r["review_limit"]) for r in found} == {("USD", 989 / 7 * 3)}


def test_peaks_of_days_with_sessions_past_midnight(spark):
    rows = [(1, "2024-05-01 23:00:00", 120), (1, "2024-05-01 23:00:00", 120), (2, "2024-05-01 23:30:00", 30), (3, "2024-05-02 00:30:00", 31),
            (4, "2024-05-02 01:00:00", 10), (5, "2024-05-02 01:00:30", 5), (6, "2024-05-03 08:00:00", 0), (7, "2024-05-03 08:00:00", None),
            (8, "2024-05-04 12:00:00", 2 * 24 * 60)]
    raw = spark.createDataFrame(rows, "session_id long, s string, minutes int").withColumn("started_at", F.col("s").cast("timestamp_ntz"))
    at = lambda *a: dt.datetime(2024, 5, *a)
    assert sorted(tuple(r) for r in viewing.peak_concurrency(raw).collect()) == [
        (dt.date(2024, 5, 1), 2, at(1, 23, 30)), (dt.date(2024, 5, 2), 3, at(2, 1, 0, 30)), (dt.date(2024, 5, 4), 1, at(4, 12)),
        (dt.date(2024, 5, 5), 1, at(5)), (dt.date(2024, 5, 6), 1, at(6))]


def test_members_move_to_three_tiers(spark):
    """Ten travellers flew 100 to 1,000 miles: silver starts at 550 and gold at 910. Member 77 never flew, traveller 10 isn't a member."""
    flights = spark.createDataFrame([(i, 100 * i) for i in range(1, 11)], "flight_id long, distance_miles int")
    tickets = spark.createDataFrame([(i, i) for i in range(1, 11)], "user_id long, flight_id long")
    members = spark.createDataFrame([(1,), (5,), (6,), (6,), (9,), (77,)], "user_id long")
    got = sorted(tuple(r) for r in loyalty.assign_tiers(members, tickets, flights).collect())
    assert got == [(1, 100, "Bronze"), (5, 500, "Bronze"), (6, 600, "Silver"), (9, 900, "Silver"), (77, 0, "Bronze")]
    more = loyalty.assign_tiers(spark.createDataFrame([(10,)], "user_id long"), tickets, flights)
    assert [tuple(r) for r in more.collect()] == [(10, 1000, "Gold")]
    nobody = loyalty.assign_tiers(members, tickets.limit(0), flights)
    assert {r["new_tier"] for r in nobody.collect()} == {"Bronze"}


def test_spending_per_city_survives_new_and_missing_fields(spark):
    record = lambda amount, kind="debit", user=1, city="Oslo", **more: {"userId": user, "txnType": kind, "amount": amount, "location": {"city": city}, **more}
    plain = [record("$1,000.50"), record("$2", "DEBIT", 2), record("$9", " debit", 3), record("$7", "credit", None), record("7", user="8"), record(None)]
    odd = [record("$1", city=5), record("$2", location=None), record("$4", location="Oslo"), record("$8", location={"zip": [1]}), {}, None, "text"]
    new = [record("$16", id={"now": "an object"}, tags=[1, "a", None], loyalty={"tier": {"name": "x"}}), record("$32", location={"city": "Oslo", "geo": {"lat": 1.5}})]
    bodies = [{"data": plain}, {"data": odd, "total": "many"}, {"data": new}, {"data": {"no": "list"}}, [1]]
    pages = [(i, i, 200, json.dumps(b)) for i, b in enumerate(bodies)] + [(90, 90, 200, json.dumps(bodies[0])[:-3]), (91, 0, 503, "{}"), (92, 93, 200, None)]
    df = spark.createDataFrame(pages, "fetch_id long, page_no int, http_status int, body string")
    got = {r["city"]: tuple(r)[1:] for r in ledger.city_spending(ledger.records(df)).collect()}
    assert got == {"Oslo": (8, 3, Decimal("1050.5")), None: (7, 1, Decimal(15))}
    tags = ledger.records(df).where("page_no = 2").select(F.try_variant_get("record", "$.loyalty.tier.name", "string").alias("tier"))
    assert {r["tier"] for r in tags.collect()} == {"x", None}
