"""Daily temperatures and the backfill plan, worked by hand and against a day-by-day count. All responses are made up."""

import datetime as dt
import json
import random

import pytest

from quarry.plans import weather

SCHEMA = "response_id long, location_id long, window_start string, window_end string, http_status int, fetched_at string, body string"


def body(days, hour="09:00"):
    return json.dumps({"unit": "metric", "days": [{"date": d, "hours": [{"time": hour, "temp_c": t, "humidity": 5}]} for d, t in days]})


def responses(spark, rows):
    df = spark.createDataFrame([(i, loc, a, b, status, None, text) for i, (loc, a, b, status, text) in enumerate(rows)], SCHEMA)
    return df.selectExpr("response_id", "location_id", "date(window_start) window_start", "date(window_end) window_end", "http_status", "body")


def test_revised_days_win_and_broken_answers_change_nothing(spark):
    first = body([("2020-01-01", 1.0), ("2020-01-02", 2.0), ("2020-01-03", 3), ("2020-02-30", 9.0), ("20-1-4", 9.0)])
    revised = body([("2020-01-02", 7.5), ("2020-01-03", None)])
    twice = json.dumps({"days": [{"date": "2020-01-05", "hours": [{"time": "09:00", "temp_c": 1}, {"time": "09:00", "temp_c": 4}, {"time": "10:00", "temp_c": 8}]},
                                 {"date": "2020-01-06", "hours": []}, {"date": "2020-01-07"}], "new": {"x": [1]}})
    cut = body([("2020-01-01", 50.0), ("2020-01-02", 50.0)])
    rows = [(1, "2020-01-01", "2020-01-09", 200, b) for b in (first, revised, twice, cut[:-1], cut[:-30], "[1]", "", None)]
    rows += [(1, "2020-01-01", "2020-01-09", 503, cut), (2, "2020-01-01", "2020-01-09", 200, body([("2020-01-01", 6.0)], "12:00"))]
    got = {(r["location_id"], str(r["date"])): r["temp_c"] for r in weather.daily_temperatures(responses(spark, rows)).collect()}
    assert got == {(1, "2020-01-01"): 1.0, (1, "2020-01-02"): 7.5, (1, "2020-01-03"): 3.0, (1, "2020-01-05"): 4.0}


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_holds_each_uncovered_day_once(spark, seed):
    rng, start = random.Random(seed), dt.date(2020, 1, 1)
    end = start + dt.timedelta(days=200)
    rows, covered = [], {loc: set() for loc in range(1, 7)}
    for _ in range(60):
        loc, a = rng.randint(1, 5), start + dt.timedelta(days=rng.randint(-40, 210))
        b = a + dt.timedelta(days=rng.choice([0, 9, 29, 29]))
        kind = rng.choice(["good", "good", "failed", "cut", "other hour", "empty"])
        text = body([(str(a), 1.0)], "12:00" if kind == "other hour" else "09:00") if kind != "empty" else '{"days": []}'
        rows.append((loc, str(a), str(b), 429 if kind == "failed" else 200, text[:-2] if kind == "cut" else text))
        if kind == "good":
            covered[loc] |= {a + dt.timedelta(days=k) for k in range((b - a).days + 1)}
    listed = spark.createDataFrame([(i, c) for i, c in [(1, "a"), (1, "a"), (2, None), (3, "b"), (4, "c"), (6, "new")]], "location_id long, city string")
    plan = weather.backfill_plan(listed, responses(spark, rows), str(start), str(end)).collect()
    days = [(r["location_id"], r["window_start"] + dt.timedelta(days=k)) for r in plan for k in range((r["window_end"] - r["window_start"]).days + 1)]
    want = {(loc, start + dt.timedelta(days=k)) for loc in (1, 2, 3, 4, 6) for k in range(200) if start + dt.timedelta(days=k) not in covered[loc]}
    assert len(days) == len(set(days)) and set(days) == want
    starts = {(r["location_id"], r["window_start"]) for r in plan}
    for r in plan:  # a window is full unless its run of days ends with it
        assert (r["window_end"] - r["window_start"]).days == 29 or (r["location_id"], r["window_end"] + dt.timedelta(days=1)) not in want
        before = r["window_start"] - dt.timedelta(days=1)
        assert (r["location_id"], before) not in want or (r["location_id"], r["window_start"] - dt.timedelta(days=30)) in starts
