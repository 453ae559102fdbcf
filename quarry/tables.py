"""Access to the tables the analyses read: one Parquet file (or folder) per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with an explicit schema, whether it is stored as one
    file or as a folder of files: the path is a pattern that matches either."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def store(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the stored rows, so that using them doesn't repeat its work."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``, or an empty table where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_to_log(rows: DataFrame, path: str) -> None:
    """Add a few rows to a log of finished work. They come in one file, so readers see all of them or none."""
    rows.coalesce(1).write.mode("append").parquet(path)
