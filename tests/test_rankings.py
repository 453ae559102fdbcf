"""Counts and rankings worked out by hand: ties, nulls, repeated rows and text that doesn't parse."""

import datetime as dt
import os

from quarry import sources
from quarry.plans import arrivals, books, collisions, crime, loyalty, metering, passengers, trades, vehicles


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_crime_rankings(spark):
    theft, fraud, arson = (1, "THEFT"), (2, "FRAUD"), (3, "ARSON")
    made = [  # report, date, crime, age, premise
        (1, "01/05/2021 01:00:00 AM", *theft, 20, "STREET"), (1, "01/05/2021 01:00:00 AM", *theft, 20, "STREET"),
        (2, "03/31/2021 11:59:59 PM", *theft, 29, "STREET"), (3, "02/01/2021 12:00:00 PM", *fraud, 30, "BANK"),
        (4, "02/02/2021 12:00:00 PM", *arson, 30, "BANK"), (5, "04/01/2021 12:00:00 AM", *fraud, 30, "BANK"),
        (6, "not a date", *fraud, 30, "STREET"), (7, None, *fraud, 30, "STREET"),
        (8, "07/01/2022 12:00:00 AM", *arson, 19, "STREET"), (9, "07/01/2022 12:00:00 AM", *arson, 59, "MAIN STREET"),
        (10, "07/02/2022 12:00:00 AM", *theft, None, "street"), (11, "07/02/2023 12:00:00 AM", *arson, 60, "STREET"),
    ]
    df = spark.createDataFrame([(*r, 7) for r in made], "dr_no long, date_occ string, crm_cd int, crm_cd_desc string, "
                               "vict_age int, premis_desc string, premis_cd int")
    assert found(crime.years_present(df)) == [(2021,), (2022,), (2023,)]
    assert found(crime.top_by_season(df, n=1)) == [("spring", 2, "FRAUD", 1, 1), ("winter", 1, "THEFT", 2, 1)]
    assert found(crime.top_by_season(df, n=2)) == [
        ("spring", 2, "FRAUD", 1, 1), ("winter", 1, "THEFT", 2, 1), ("winter", 2, "FRAUD", 1, 2), ("winter", 3, "ARSON", 1, 2)]
    assert found(crime.top_by_age(df)) == [("50-59", 3, "ARSON", 1, 1)]
    assert found(crime.top_at_premise(df)) == [(7, "MAIN STREET", "ARSON", 1), (7, "STREET", "ARSON", 2)]


def test_collision_rankings(spark):
    made = [(1, "1/2/2020", "0:05", "QUEENS", "a"), (1, "1/2/2020", "0:05", "QUEENS", "a"), (2, "1/3/2020", "13:00", "BRONX", None),
            (3, "1/3/2021", "13:59", "BRONX", "b"), (4, "1/4/2021", "13:10", "BRONX", "c"), (5, "x", "oops", "BRONX", "c"),
            (6, "1/1/2021", None, None, "c")]
    df = spark.createDataFrame(made, "collision_id long, crash_date string, crash_time string, borough string, zip_code string")
    assert found(collisions.top_borough(df)) == [(2020, "BRONX", 1), (2020, "QUEENS", 1), (2021, "BRONX", 2)]
    assert found(collisions.peak_hours(df, 2)) == [(13, 3), (None, 2)]
    assert found(collisions.top_zips(df, 1)) == [(2020, "BRONX", None, 1, 1), (2020, "QUEENS", "a", 1, 1),
                                                 (2021, "BRONX", "b", 1, 1), (2021, "BRONX", "c", 1, 1)]


def test_book_counts(spark):
    made = [(1, "Ann/Bo", "5/3/1997"), (1, "Ann/Bo", "5/3/1997"), (2, "Bo", "1/1/1997"), (3, "Ann", "13/40/98"), (4, None, None)]
    df = spark.createDataFrame(made, "book_id long, authors string, publication_date string")
    assert found(books.total(df)) == [(4,)]
    assert found(books.by_byline_year(df)) == [("Ann", 98, 1), ("Ann/Bo", 1997, 1), ("Bo", 1997, 1), (None, None, 1)]
    assert ("Bo", 1997, 2) in found(books.by_author_year(df))
    assert found(books.most_prolific(df)) == [("Ann", 2), ("Bo", 2)]


def test_passenger_counts(spark):
    day = dt.date(2022, 1, 1)
    made = [("LAX", "JFK", day, 30, "Peru"), ("LAX", "JFK", day, 31, None), ("AMS", "JFK", None, None, "Chad"),
            ("AMS", "JFK", day, 90, "Peru"), ("0", "JFK", day, 1, "Fiji"), (None, "JFK", day, 1, "Fiji"), ("AMS", None, day, 1, "Fiji")]
    df = spark.createDataFrame(made, "arrival_airport string, departure_airport string, arrival_date date, passenger_age int, nationality string")
    assert found(passengers.flights_by_date(df)) == [(None, 1), (day, 3)]
    assert found(passengers.top_destination(df)) == [("AMS", 2)]
    assert found(passengers.mean_age(df)) == [(50.0,)]
    assert found(passengers.top_nationalities(df, 1)) == [("Peru", 2)]


def test_trade_rankings(spark):
    def trade(i, symbol, kind, day, price, volume, notes="n"):
        return (i, symbol, kind, dt.date(2024, 1, day), "09:00", price, volume, "USD", 0.0, notes)

    made = [trade(1, "A", "buy", 1, 1.0, 10), trade(1, "A", "buy", 1, 1.0, 10), trade(2, "A", "sold", 4, 2.0, 30),
            trade(3, "B", "sold", 1, 5.0, 5), trade(4, "B", "BUY", 2, 5.0, 25), trade(5, "B", "buy", 3, 5.0, 900, None)]
    df = spark.createDataFrame(made, "trade_id long, stock_symbol string, trade_type string, trade_date date, trade_time string, "
                               "trade_price double, trade_volume long, trade_currency string, trade_fee double, trade_notes string")
    assert found(trades.mean_price(df)) == [("A", 2.0), ("B", 5.0)]
    assert found(trades.busiest_symbol(df)) == [("A", dt.date(2024, 1, 1), 1)]
    assert found(trades.largest_volume_jump(df)) == [("A", dt.date(2024, 1, 4), 20)]
    assert found(trades.most_sold_and_bought(df)) == [("most_bought", "A", 1), ("most_sold", "A", 1)]


def test_vehicle_rankings(spark):
    made = [("v1", "2021", "X"), ("v1", "2021", "X"), ("v2", "2022", "X"), ("v3", "2022", "X"), ("v4", "2022", "Y"),
            ("v5", "2022", None), ("v6", "2017", "Y"), ("v7", "n/a", "Y")]
    df = spark.createDataFrame(made, "vin string, model_year string, model string")
    assert found(vehicles.count_by_model(df)) == [("X", 4), ("Y", 3), (None, 1)]
    assert found(vehicles.top_models(df, n=2)) == [("2021", "X", 1, 1), ("2022", "X", 2, 1), ("2022", "Y", 1, 2), ("2022", None, 1, 2)]
    assert found(vehicles.fastest_growing(df)) == [("X", "2022", 1)]


def test_state_with_most_cities(spark):
    made = [(0, 1, "a", "Ohio"), (1, 2, "b", "Ohio"), (2, 2, "b", "Ohio"), (3, 3, "c", "Iowa"), (4, 4, "d", "Iowa"),
            (5, None, "e", "Iowa"), (6, 5, None, "Ohio"), (7, 99, "f", "Ohio")]
    df = spark.createDataFrame(made, "position long, sr_no int, city string, state string")
    assert found(arrivals.state_with_most_cities(df)) == [("Iowa", 2)]


def test_monthly_miles(spark):
    made = [("2021-05-01 00:00:00", 10), ("2022-05-31 23:59:59", 5), ("2022-06-01 00:00:00", None), (None, 3)]
    df = spark.createDataFrame(made, "at string, distance_miles int").selectExpr(
        "cast(at as timestamp_ntz) as actual_departure_datetime", "distance_miles")
    assert found(loyalty.monthly_miles(df)) == [(5, 15), (6, None), (None, 3)]


def test_metering_outcomes(spark):
    customer = "0123456789abcdef" * 2  # made up, like the lines below
    lines = [f"{customer},abcdef,t1,2021-03-03 17:30:00", f"{customer},abcdef,t1,2021-03-03T17:59:59.5+02:00",
             f'"{customer}",abcdef,"t,1",2021-03-03 18:00:00Z', f"{customer},abcdef,t1", f"{customer},abcde,%test%,2021-03-03 17:30:00",
             f"{customer},abcdef,%test%,never", f"{customer.upper()},abcdef,t1,never", f"{customer},abcdef,t1,2021-02-30 17:30:00"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert found(metering.rejects(df)) == [("bad_customer_id", 1), ("bad_event_type", 1), ("bad_time", 1), ("bad_width", 1),
                                           ("test_transaction", 1), ("valid", 3)]
    assert found(metering.hourly_counts(df)) == [(customer, dt.datetime(2021, 3, 3, 17), 2), (customer, dt.datetime(2021, 3, 3, 18), 1)]


def test_rows_from_memory_written_as_json(spark, scratch):
    df = sources.from_records(spark, [(1, "a"), (2, None)], "x int, kind string")
    sources.write_json(df, os.path.join(scratch, "json"), partition_by=["kind"])
    assert found(sources.read_json(spark, os.path.join(scratch, "json"), "x int, kind string")) == found(df)
    assert sources.from_records(spark, [], "x int").count() == 0
