"""Readers and writers: round trips through fresh folders and dirty-input cases built here."""

import json
import os

import pytest
from pyspark.sql import functions as F

from quarry import sources
from quarry.plans import ledger, photos, routes, trades, vehicles, weather
from quarry.sources import api
from quarry.sources.api import PageFetchError, read_paged_api
from quarry.sources.http import fetch_json


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_csv_checked_flags_wrong_widths(spark, scratch):
    path = write_text(scratch, "events.csv", 'a,b,c,d\na,"b,x",c,d\na,b,c\na,b,c,d,e\n"a""q",b,c,d\n')
    df = sources.read_csv_checked(spark, path, "f1 string, f2 string, f3 string, f4 string")
    got = sorted((r["f1"], r["_corrupt"] is None) for r in df.collect())
    assert got == [("a", False), ("a", False), ("a", True), ("a", True), ('a"q', True)]


def test_read_csv_with_spaces_in_names(spark, scratch):
    path = write_text(scratch, "crash.csv", "CRASH DATE,NUMBER OF PERSONS INJURED\n01/02/2020,3\n")
    df = sources.read_csv(spark, path)
    assert [tuple(r) for r in df.collect()] == [("01/02/2020", 3)]


def test_read_json_and_envelope(spark, scratch):
    write_text(scratch, "page.json", json.dumps({"total_pages": 1, "data": [{"id": 1}, {"id": 2}]}))
    df = sources.read_json(spark, os.path.join(scratch, "page.json"), multiline=True)
    rows = sources.unwrap_envelope(df, "data", keep=["total_pages"]).collect()
    assert [(r["total_pages"], r["position"], r["id"]) for r in rows] == [(1, 0, 1), (1, 1, 2)]


def test_positional_fields_never_borrow_values(spark):
    exports = spark.createDataFrame([
        (1, ["model", "vin_1_10"], [["M1", "V1"], ["M2"], [None, "V3"]]),
        (2, ["vin_1_10", "make"], [["V4", "K"]]),
    ], "snapshot_id long, field_names array<string>, rows array<array<string>>")
    got = sorted(tuple(r) for r in vehicles.registrations(exports).select("snapshot_id", "position", "vin", "model",
                                                                        "make").collect())
    assert got == [(1, 0, "V1", "M1", None), (1, 1, None, "M2", None), (1, 2, "V3", None, None),
                   (2, 0, "V4", None, "K")]


def test_read_lines_keeps_file_order(spark, scratch):
    path = write_text(scratch, "photos.txt", "\n".join(f"line {i}" for i in range(50)) + "\n")
    df = sources.read_lines(spark, path)
    ordered = [r["line"] for r in df.orderBy("file", "offset", "line_no").collect()]
    assert ordered == [f"line {i}" for i in range(50)]


def test_csv_round_trip_and_existing_path_fails(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    out = os.path.join(scratch, "out")
    sources.write_csv(df, out, single_file=True)
    back = spark.read.schema("k string, v int").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", None)]
    with pytest.raises(Exception):
        sources.write_csv(df, out)


def test_nested_json_round_trip(spark, scratch):
    df = spark.createDataFrame([("c1", "2021-03-01 01:00:00", 2), ("c1", "2021-03-01 00:00:00", 5),
                                ("c2", "2021-03-02 00:00:00", 1)], "cust string, hour string, n long")
    out = os.path.join(scratch, "docs")
    sources.write_nested_json(df, "cust", "hour", "n", out)
    docs = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    merged = {k: v for d in docs for k, v in d.items()}
    assert merged == {"c1": {"2021-03-01 00:00:00": 5, "2021-03-01 01:00:00": 2}, "c2": {"2021-03-02 00:00:00": 1}}
    assert list(merged["c1"]) == sorted(merged["c1"])


def test_write_lines_in_order(spark, scratch):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "pos int, v string")
    out = os.path.join(scratch, "lines")
    sources.write_lines(df, F.col("v"), ["pos"], out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p)).read() for p in parts)
    assert text.split() == ["a", "b", "c"]


def test_sql_over_named_tables(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert sources.sql(spark, "SELECT sum(x) FROM t", t=a).collect()[0][0] == 3


def test_paged_api_reads_pages_zero_to_total_inclusive(spark, scratch):
    # Made-up stored API responses: three pages, total_pages = 2.
    for page in range(3):
        body = {"page": page, "total_pages": 2, "data": [{"id": page * 10 + i, "userId": 1, "userName": "u",
                                                          "timestamp": 1000 + page * 10 + i, "txnType": "credit",
                                                          "amount": "$1.00"} for i in range(2)]}
        write_text(scratch, f"page-{page}.json", json.dumps(body))
    pages = read_paged_api(spark, "file://" + scratch + "/page-{page}.json", partitions=2)
    assert sorted(r["page_no"] for r in pages.collect()) == [0, 1, 2]
    txns = ledger.transactions(pages.withColumn("fetch_id", F.col("page_no").cast("long")))
    assert txns.count() == 6


def test_fetch_json_fails_on_error_status(spark):
    reqs = spark.createDataFrame([(1,), (2,)], "location int")

    def flaky(url, timeout):
        return (503, "busy") if url.endswith("2") else (200, "{}")

    with pytest.raises(Exception, match="HTTP 503"):
        fetch_json(reqs, "mem://weather?q={location}", transport=flaky).collect()
    ok = fetch_json(reqs, "mem://weather?q={location}", transport=lambda u, t: (200, '{"ok": true}')).collect()
    assert sorted((r["location"], r["status"]) for r in ok) == [(1, 200), (2, 200)]
    assert PageFetchError.__name__ == "PageFetchError"


def test_fetch_goes_on_where_it_stopped(spark, scratch):
    """A made-up service that fails once for every third place, once by not answering, and never knows place 7."""
    import collections

    from quarry.sources.resume import fetch_missing, http_call, request_ledger
    from quarry.tables import read_if_written

    asked = os.path.join(scratch, "asked")
    os.mkdir(asked)

    def service(url, timeout):
        place = url.rsplit("=", 1)[1]
        calls = len([f for f in os.listdir(asked) if f.startswith(place + "-")])
        with open(os.path.join(asked, f"{place}-{calls}"), "w"):
            pass
        if place == "7":
            return 404, "unknown"
        if int(place) % 3 == 0 and not calls:
            if place == "3":
                raise ConnectionError("no answer")
            return 503, "busy"
        return 200, '{"place": %s}' % place

    path, schema = os.path.join(scratch, "answers"), "place int, attempt int, status int, body string"
    requests, good = spark.createDataFrame([(i,) for i in range(1, 13)] + [(1,)], "place int"), F.coalesce(F.col("status") == 200, F.lit(False))

    def stops(missing):
        raise KeyboardInterrupt

    call, batches = http_call("mem://weather?q={place}", transport=service), []
    with pytest.raises(KeyboardInterrupt):  # stopped in the second of three batches
        fetch_missing(requests, lambda m: batches.append(1) or (call(m) if len(batches) == 1 else stops(m)), path, schema, good, batches=3)
    kept = read_if_written(spark, path, schema).count()
    assert 0 < kept < 12
    runs = [fetch_missing(requests, call, path, schema, good, batches=3) for _ in range(3)]
    answers = read_if_written(spark, path, schema)
    ledger = {r["place"]: (r["attempts"], r["answered"], r["body"]) for r in request_ledger(requests, answers, ["place"], good, ["body"]).collect()}
    assert all(ledger[i] == (2 if i % 3 == 0 else 1, True, '{"place": %s}' % i) for i in range(1, 13) if i != 7)
    assert ledger[7][1:] == (False, None) and runs[-1] == 1  # only place 7 is still asked for
    calls = collections.Counter(f.split("-")[0] for f in os.listdir(asked))
    assert calls == {str(i): n for i, (n, _, _) in ledger.items()} and answers.count() == sum(calls.values())
    assert answers.where("status is null").select("place", "body").collect() == [(3, "no answer")]


def test_page_without_success_fails_the_read(spark, scratch):
    """The first page names three pages; the third one is missing from the made-up service."""
    for page in range(2):
        write_text(scratch, f"page-{page}", json.dumps({"total_pages": 2, "data": []}))
    url = "file://" + scratch + "/page-{page}"
    with pytest.raises(Exception):
        read_paged_api(spark, url).collect()
    write_text(scratch, "page-2", "{}")
    assert sorted(r["page_no"] for r in read_paged_api(spark, url).collect()) == [0, 1, 2]


def test_status_of_a_page_is_checked(monkeypatch):
    monkeypatch.setattr(api, "fetch", lambda url, timeout: (200, '{"total_pages": 1}') if url.endswith("0") else (500, "error"))
    reader = api.PagedApiDataSource({"url": "mem://{page}", "partitions": "1"}).reader(api.PAGE_SCHEMA)
    with pytest.raises(PageFetchError, match="page 1: HTTP 500"):
        list(reader.read(reader.partitions()[0]))


def test_date_windows(spark):
    locs = spark.createDataFrame([(7,)], "location int")
    got = weather.date_windows(locs).orderBy("window_no").collect()
    assert len(got) == 160
    assert (str(got[0]["window_start"]), str(got[0]["window_end"])) == ("2010-01-01", "2010-01-30")
    assert (str(got[-1]["window_start"]), str(got[-1]["window_end"])) == ("2023-01-23", "2023-02-21")
    tail = weather.date_windows(locs, keep_tail=True).orderBy("window_no").collect()
    assert str(tail[-1]["window_end"]) == "2023-03-22"


def test_backfill_stores_every_response(spark, scratch):
    locs = spark.createDataFrame([(1,), (2,)], "location int")
    windows = weather.date_windows(locs, "2020-01-01", "2020-03-01")
    out = os.path.join(scratch, "responses")
    res = weather.backfill(windows, "mem://history?q={location}&dt={window_start}&end_dt={window_end}&hour={hour}",
                           out=out, transport=lambda u, t: (200, json.dumps({"url": u})))
    assert res.count() == windows.count() == 2 * 2
    assert spark.read.json(out).count() == 4


def test_job_writers(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    legs = spark.read.parquet(os.path.join(root, "flight_legs.parquet"))
    routes.write_export(legs, os.path.join(scratch, "routes"))
    back = spark.read.csv(os.path.join(scratch, "routes"))
    assert back.count() == routes.export_rows(legs).count()
    log = spark.read.parquet(os.path.join(root, "trade_log.parquet"))
    trades.write_cleaned(log, os.path.join(scratch, "trades"))
    assert spark.read.parquet(os.path.join(scratch, "trades")).count() == trades.clean(log).count()
    cat = spark.createDataFrame([(1, "Miami", "2021-01-01 10:00:00", "jpg"), (2, "Miami", None, "png")],
                                "position long, city string, t string, extension string").withColumn(
        "time", F.col("t").cast("timestamp_ntz"))
    photos.write_names(photos.assign_names(cat), os.path.join(scratch, "names"))
    lines = [r[0] for r in spark.read.text(os.path.join(scratch, "names")).collect()]
    assert sorted(lines) == ["Miami_1.png", "Miami_2.jpg"]
