"""Electric-vehicle registry jobs: load positional exports into typed rows, then count records per
model, rank models per model year and find the fastest-growing model.

Input: ``ev_snapshots``, one export per row: ``field_names`` gives the field name at each
position and ``rows`` holds the records as arrays of text. Field order differs between exports,
so every field is located by name in its own export; a missing name yields null, never the value
of another field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import count_by, lag_delta, top_k, top_n_per_group
from quarry.session import new_folder
from quarry.sources.files import read_positional
from quarry.tables import store, table

# Output column -> field name in the export's metadata.
REGISTRATION_FIELDS = {
    "vin": "vin_1_10",
    "model_year": "model_year",
    "make": "make",
    "model": "model",
    "ev_type": "ev_type",
    "electric_range": "electric_range",
}


def registrations(exports: DataFrame) -> DataFrame:
    return read_positional(exports, REGISTRATION_FIELDS)


def write_registrations(exports: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store the typed registrations table as Parquet and return it."""
    return store(registrations(exports), path, mode)


def count_by_model(regs: DataFrame) -> DataFrame:
    """Records per model text (null is its own group)."""
    return count_by(regs, ["model"], name="vehicles")


def top_models(regs: DataFrame, since: int = 2018, n: int = 3) -> DataFrame:
    """Top ``n`` models per model year by distinct vehicle numbers (rank with gaps), for years
    read as integers at least ``since``. The year filter is applied before ranking because it
    selects whole ranking groups."""
    recent = regs.where(F.col("model_year").try_cast("int") >= since)
    counts = recent.groupBy("model_year", "model").agg(F.count_distinct("vin").cast("bigint").alias("vehicles"))
    ranked = top_n_per_group(counts, ["model_year"], [F.col("vehicles").desc()], n, "rank")
    return ranked.select("model_year", "model", "vehicles", F.col("rnk").cast("int"))


def fastest_growing(regs: DataFrame, years: Sequence[str] = ("2021", "2022")) -> DataFrame:
    """The (model, model year) with the largest rise in distinct vehicles over the model's
    previous observed year (years ordered as text, nulls first), among target ``years``."""
    counts = regs.groupBy("model", "model_year").agg(F.count_distinct("vin").alias("vehicles"))
    deltas = lag_delta(counts, ["model"], [F.col("model_year").asc_nulls_first()], "vehicles", "growth")
    kept = deltas.where(F.col("model_year").isin(*years) & F.col("growth").isNotNull())
    return top_k(kept.select("model", "model_year", F.col("growth").cast("bigint")),
                 [F.col("growth").desc()], 1, [F.col("model").asc_nulls_first(), F.col("model_year").asc_nulls_first()])


def ev_registrations_load(spark: SparkSession, root: str) -> DataFrame:
    """The typed registrations, stored in a new folder under the checkpoint root."""
    return write_registrations(table(spark, root, "ev_snapshots"), new_folder(spark, "registrations"))


def ev_count_by_model(spark: SparkSession, root: str) -> DataFrame:
    return count_by_model(registrations(table(spark, root, "ev_snapshots")))


def ev_top_models(spark: SparkSession, root: str) -> DataFrame:
    return top_models(registrations(table(spark, root, "ev_snapshots")))


def ev_fastest_growing(spark: SparkSession, root: str) -> DataFrame:
    return fastest_growing(registrations(table(spark, root, "ev_snapshots")))


# Reference SQL (DuckDB) for each query above.
_REGS = """
SELECT snapshot_id, CAST(pos - 1 AS INTEGER) AS position,
  CASE WHEN list_position(field_names, 'vin_1_10') IS NOT NULL THEN rec[list_position(field_names, 'vin_1_10')] END AS vin,
  CASE WHEN list_position(field_names, 'model_year') IS NOT NULL THEN rec[list_position(field_names, 'model_year')] END AS model_year,
  CASE WHEN list_position(field_names, 'make') IS NOT NULL THEN rec[list_position(field_names, 'make')] END AS make,
  CASE WHEN list_position(field_names, 'model') IS NOT NULL THEN rec[list_position(field_names, 'model')] END AS model,
  CASE WHEN list_position(field_names, 'ev_type') IS NOT NULL THEN rec[list_position(field_names, 'ev_type')] END AS ev_type,
  CASE WHEN list_position(field_names, 'electric_range') IS NOT NULL THEN rec[list_position(field_names, 'electric_range')] END AS electric_range
FROM (SELECT snapshot_id, field_names, unnest(rows) AS rec, unnest(range(1, len(rows) + 1)) AS pos FROM ev_snapshots)"""

EV_REGISTRATIONS_LOAD_SQL = _REGS

EV_COUNT_BY_MODEL_SQL = f"SELECT model, CAST(count(*) AS BIGINT) AS vehicles FROM ({_REGS}) GROUP BY 1"

EV_TOP_MODELS_SQL = f"""
WITH c AS (SELECT model_year, model, count(DISTINCT vin) AS vehicles FROM ({_REGS})
           WHERE TRY_CAST(model_year AS INTEGER) >= 2018 GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY model_year ORDER BY vehicles DESC) AS rnk FROM c)
SELECT model_year, model, CAST(vehicles AS BIGINT) AS vehicles, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 3
"""

EV_FASTEST_GROWING_SQL = f"""
WITH c AS (SELECT model, model_year, count(DISTINCT vin) AS vehicles FROM ({_REGS}) GROUP BY 1, 2),
g AS (SELECT model, model_year,
             vehicles - lag(vehicles) OVER (PARTITION BY model ORDER BY model_year ASC NULLS FIRST) AS growth FROM c)
SELECT model, model_year, CAST(growth AS BIGINT) AS growth FROM g
WHERE model_year IN ('2021', '2022') AND growth IS NOT NULL
ORDER BY growth DESC, model ASC NULLS FIRST, model_year ASC NULLS FIRST LIMIT 1
"""
