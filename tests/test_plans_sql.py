"""Each analysis against its reference SQL, run by DuckDB over the same Parquet tables.

Both the regular tables (sf0.01) and the small odd copy, which holds nulls, repeated rows and
repeated keys, are checked.
"""

import os

import pytest

from quarry import testing
from quarry.plans import (billing, books, collisions, crime, ledger, loyalty, metering, routes, text, trades,
                          usage_loads, vehicles, viewing, weather)
from quarry.streaming import late_usage

CASES = [
    (crime.crime_years, crime.CRIME_YEARS_SQL),
    (crime.crime_largest_increase, crime.CRIME_LARGEST_INCREASE_SQL),
    (crime.crime_top_by_season, crime.CRIME_TOP_BY_SEASON_SQL),
    (crime.crime_top_by_age, crime.CRIME_TOP_BY_AGE_SQL),
    (crime.crime_top_at_premise, crime.CRIME_TOP_AT_PREMISE_SQL),
    (crime.crime_duplicate_reports, crime.CRIME_DUPLICATE_REPORTS_SQL),
    (collisions.collision_top_borough, collisions.COLLISION_TOP_BOROUGH_SQL),
    (collisions.collision_peak_hours, collisions.COLLISION_PEAK_HOURS_SQL),
    (collisions.collision_mean_casualties, collisions.COLLISION_MEAN_CASUALTIES_SQL),
    (collisions.collision_top_zips, collisions.COLLISION_TOP_ZIPS_SQL),
    (collisions.collision_key_profile, collisions.COLLISION_KEY_PROFILE_SQL),
    (trades.trade_cleaning, trades.TRADE_CLEANING_SQL),
    (trades.trade_duplicate_summary, trades.TRADE_DUPLICATE_SUMMARY_SQL),
    (trades.trade_mean_price, trades.TRADE_MEAN_PRICE_SQL),
    (trades.trade_busiest_symbol, trades.TRADE_BUSIEST_SYMBOL_SQL),
    (trades.trade_largest_volume_jump, trades.TRADE_LARGEST_VOLUME_JUMP_SQL),
    (trades.trade_most_sold_and_bought, trades.TRADE_MOST_SOLD_AND_BOUGHT_SQL),
    (books.book_total, books.BOOK_TOTAL_SQL),
    (books.books_by_byline_year, books.BOOKS_BY_BYLINE_YEAR_SQL),
    (books.books_by_author_year, books.BOOKS_BY_AUTHOR_YEAR_SQL),
    (books.most_prolific_authors, books.MOST_PROLIFIC_AUTHORS_SQL),
    (books.book_null_profile, books.BOOK_NULL_PROFILE_SQL),
    (books.book_key_profile, books.BOOK_KEY_PROFILE_SQL),
    (loyalty.elite_share_query, loyalty.ELITE_SHARE_SQL),
    (loyalty.member_miles_query, loyalty.MEMBER_MILES_SQL),
    (loyalty.tier_thresholds_query, loyalty.TIER_THRESHOLDS_SQL),
    (loyalty.flights_to_elite_query, loyalty.FLIGHTS_TO_ELITE_SQL),
    (loyalty.monthly_miles_query, loyalty.MONTHLY_MILES_SQL),
    (loyalty.member_null_profile_query, loyalty.MEMBER_NULL_PROFILE_SQL),
    (loyalty.member_duplicate_summary_query, loyalty.MEMBER_DUPLICATE_SUMMARY_SQL),
    (routes.twice_daily_routes, routes.TWICE_DAILY_ROUTES_SQL),
    (routes.twice_weekly_routes, routes.TWICE_WEEKLY_ROUTES_SQL),
    (routes.route_weekly_counts, routes.ROUTE_WEEKLY_COUNTS_SQL),
    (routes.route_export, routes.ROUTE_EXPORT_SQL),
    (routes.route_blocked_routes, routes.ROUTE_BLOCKED_ROUTES_SQL),
    (routes.route_schedule, routes.ROUTE_SCHEDULE_SQL),
    (vehicles.ev_registrations_load, vehicles.EV_REGISTRATIONS_LOAD_SQL),
    (vehicles.ev_count_by_model, vehicles.EV_COUNT_BY_MODEL_SQL),
    (vehicles.ev_top_models, vehicles.EV_TOP_MODELS_SQL),
    (vehicles.ev_fastest_growing, vehicles.EV_FASTEST_GROWING_SQL),
    (viewing.viewing_day_stats, viewing.VIEWING_DAY_STATS_SQL),
    (viewing.binge_days_query, viewing.BINGE_DAYS_SQL),
    (viewing.binge_summary_query, viewing.BINGE_SUMMARY_SQL),
    (billing.payment_after_message_query, billing.PAYMENT_AFTER_MESSAGE_SQL),
    (billing.channel_effectiveness_query, billing.CHANNEL_EFFECTIVENESS_SQL),
    (ledger.ledger_transactions, ledger.LEDGER_TRANSACTIONS_SQL),
    (ledger.ledger_balances, ledger.LEDGER_BALANCES_SQL),
    (ledger.ledger_unparsed_amounts, ledger.LEDGER_UNPARSED_AMOUNTS_SQL),
    (ledger.ledger_duplicate_postings, ledger.LEDGER_DUPLICATE_POSTINGS_SQL),
    (metering.usage_hourly_counts, metering.USAGE_HOURLY_COUNTS_SQL),
    (metering.usage_reject_summary, metering.USAGE_REJECT_SUMMARY_SQL),
    (metering.usage_window_lookup, metering.USAGE_WINDOW_LOOKUP_SQL),
    (metering.usage_customer_documents, metering.USAGE_CUSTOMER_DOCUMENTS_SQL),
    (text.keyword_tagging, text.KEYWORD_TAGGING_SQL),
    (ledger.ledger_city_spending, ledger.LEDGER_CITY_SPENDING_SQL),
    (late_usage.usage_late_corrections, late_usage.USAGE_LATE_CORRECTIONS_SQL),
    (usage_loads.usage_incremental_load, usage_loads.USAGE_INCREMENTAL_LOAD_SQL),
    (loyalty.member_tier_assignment, loyalty.MEMBER_TIER_ASSIGNMENT_SQL),
    (trades.trade_daily_bars, trades.TRADE_DAILY_BARS_SQL),
    (trades.trade_large_orders, trades.TRADE_LARGE_ORDERS_SQL),
    (billing.billing_open_bills, billing.BILLING_OPEN_BILLS_SQL),
    (viewing.viewing_peak_concurrency, viewing.VIEWING_PEAK_CONCURRENCY_SQL),
    (weather.weather_daily_temperature, weather.WEATHER_DAILY_TEMPERATURE_SQL),
    (weather.weather_backfill_plan, weather.WEATHER_BACKFILL_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    got = testing.spark_rows(query(spark, root))
    want = testing.sql_rows(testing.duckdb_views(root), sql)
    assert testing.diff(got, want) == ""


ZONE_SENSITIVE = [
    (crime.crime_top_by_season, crime.CRIME_TOP_BY_SEASON_SQL),
    (crime.crime_largest_increase, crime.CRIME_LARGEST_INCREASE_SQL),
    (collisions.collision_peak_hours, collisions.COLLISION_PEAK_HOURS_SQL),
    (metering.usage_hourly_counts, metering.USAGE_HOURLY_COUNTS_SQL),
    (metering.usage_customer_documents, metering.USAGE_CUSTOMER_DOCUMENTS_SQL),
    (routes.route_weekly_counts, routes.ROUTE_WEEKLY_COUNTS_SQL),
    (routes.route_export, routes.ROUTE_EXPORT_SQL),
    (viewing.binge_summary_query, viewing.BINGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("query,sql", ZONE_SENSITIVE, ids=[q.__name__ for q, _ in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, zone, query, sql):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = testing.spark_rows(query(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = testing.sql_rows(testing.duckdb_views(root), sql)
    assert testing.diff(got, want) == ""
