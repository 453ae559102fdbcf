"""Session defaults and helpers shared by every job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.tables import store

# Settings every job relies on: UTC wall clock, ANSI semantics (bad casts raise unless try_*
# is used), adaptive execution so shuffle partitions coalesce and skewed joins split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Checkpoint folders made for local sessions that name none, by Spark context.
_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a ``local`` master may leave it unset: driver and tasks are then one machine, and a fresh
    temporary folder is made once per Spark context. Any other master is refused, because
    executors can't read each other's local folders.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
            or _LOCAL_ROOTS.get(id(context)))
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that every executor can reach; master is {context.master}")
        root = _LOCAL_ROOTS[id(context)] = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh, uniquely named folder under the checkpoint root, for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back, so later steps
    neither repeat its work nor depend on executors that held it."""
    return store(df, new_folder(df.sparkSession, purpose))


def ship_by_value(*modules) -> None:
    """Serialize functions and classes of ``modules`` by value when Spark sends them to Python
    workers, so executors run them without having this package installed."""
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def with_state_partitions(spark: SparkSession, partitions: int | None, start) -> None:
    """Run ``start`` (which starts a streaming query and waits for it) with the shuffle-partition
    count that a new checkpoint records for its state stores, then restore the session setting.

    A restarted query keeps the count stored in its checkpoint, whatever this setting says.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions or before))
    try:
        start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
