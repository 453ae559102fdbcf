"""File readers. Every reader takes an explicit schema where one is known; inference is offered
only on request, since it costs an extra pass over the input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             trim_leading: bool = False, **opts) -> DataFrame:
    """CSV with a header; types from ``schema``, or inferred when none is given."""
    reader = spark.read.option("header", header).option("ignoreLeadingWhiteSpace", trim_leading)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_csv_checked(spark: SparkSession, path: str, schema: StructType | str, corrupt_col: str = "_corrupt") -> DataFrame:
    """Headerless quoted CSV read with an explicit schema; every row is kept and
    ``corrupt_col`` holds the raw line of rows whose field count differs from the schema.

    Column pruning would let Spark skip parsing fields and so miss short or long rows; the
    corrupt column is part of the read schema, which forces the whole record to be parsed.
    """
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    st = st.add(corrupt_col, "string")
    return (spark.read.schema(st).option("header", False).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_col).option("escape", '"').csv(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False,
              drop_corrupt: bool = True) -> DataFrame:
    """JSON records (one per line, or whole files with ``multiline``)."""
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if drop_corrupt and "_corrupt_record" in df.columns:
        df = df.drop("_corrupt_record")
    return df


def unwrap_envelope(df: DataFrame, field: str = "data", keep: Iterable[str] = ()) -> DataFrame:
    """Turn an envelope's record array (``{..., data: [...]}``) into one row per record, with the
    record's index as ``position``."""
    return df.select(*keep, F.posexplode(F.col(field)).alias("position", "_rec")).select(*keep, "position", "_rec.*")


def read_positional(exports: DataFrame, fields: Mapping[str, str], names_col: str = "field_names",
                    rows_col: str = "rows", id_col: str = "snapshot_id") -> DataFrame:
    """Exports that name their fields in metadata and store records as arrays: one row per record
    with each wanted field projected from the position its name has in that export.

    ``fields`` maps output column to field name. A name missing from an export, or a record
    shorter than the position, yields null, never another field's value.
    """
    idx = {out: F.array_position(F.col(names_col), name).cast("int") for out, name in fields.items()}
    located = exports.select(F.col(id_col), *[v.alias(f"_i_{k}") for k, v in idx.items()],
                             F.posexplode(F.col(rows_col)).alias("position", "_rec"))
    values = [F.when(F.col(f"_i_{k}") > 0, F.get(F.col("_rec"), F.col(f"_i_{k}") - 1)).alias(k) for k in fields]
    return located.select(F.col(id_col), F.col("position").cast("int"), *values)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their place in the input: ``file``, ``offset`` (start of the line's split
    within the file) and ``line_no`` (rising within a split). Ordering by (file, offset, line_no)
    restores file order; it is a sort key, not a dense line number."""
    df = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    return df


def from_records(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A table from in-memory rows with an explicit schema (empty input gives an empty table)."""
    return spark.createDataFrame(list(rows), schema)


def sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames, each registered as a temporary view under its keyword."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
