"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed size. Equal blocks get one integer name, the block's rank
among the sorted blocks of its bucket; then the names of adjacent blocks are named as pairs, level by
level, until every text has a single integer. Names compare contents, never digests, so two texts get
the same identity exactly when they are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored
from quarry.tables import table

BLOCK = 4096
BUCKET_BITS = 20
HELD_BYTES = 32 << 20
_ROWS = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("blocks", pa.int32()), ("pos", pa.int32()),
                   ("block", pa.binary()), ("like_id", pa.int64()), ("like_digest", pa.binary()), ("like_pos", pa.int32())])
_SPARK_ROWS = ("doc_id long, digest binary, blocks int, pos int, block binary, "
               "like_id long, like_digest binary, like_pos int")


def one_spaced(text: bytes) -> bytes:
    """``text`` with every run of spaces and bytes 0x09-0x0D replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def text_digest(text: Column) -> Column:
    """The ``digest`` that ``exact_duplicates`` gives a text; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each text. A block that this task has seen before carries no bytes, but points to
    the earlier one; so of a large group of copies each task sends on one."""
    seen: dict[bytes, tuple] = {}
    held = 0
    for batch in batches:
        rows: list[tuple] = []
        size = 0
        for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            text = one_spaced(raw.as_py() or b"")
            digest = hashlib.sha256(text).digest()
            count = max(1, -(-len(text) // BLOCK))
            for pos in range(count):
                block = text[pos * BLOCK:(pos + 1) * BLOCK]
                like = seen.get(block)
                if like is None:
                    seen[block] = (doc_id, digest, pos)
                    held += len(block)
                    size += len(block)
                rows.append((doc_id, digest, count, pos, None if like else block, *(like or (None, None, None))))
            if held > HELD_BYTES:
                seen, held = {}, 0
            if size > HELD_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_ROWS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS, strict=True)], schema=_ROWS)


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Name rows by the rank of ``keys`` in their bucket, a fixed number of bits of their hash."""
    bucket = F.shiftrightunsigned(F.xxhash64(*keys), 64 - BUCKET_BITS)
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*keys))
    return rows.withColumn("bucket", bucket).withColumn("name", F.shiftleft("bucket", 63 - BUCKET_BITS) + rank).drop("bucket")


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct pair of id and text: ``doc_id``, ``digest`` (SHA-256 of the text with single
    spaces), ``blocks`` and ``name``, which together identify the text, and ``copies``, its rows."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sent = texts.mapInArrow(_blocks, _SPARK_ROWS)
    first = F.col("block").isNotNull()
    # Blocks seen before go to the bucket of a value of their own; they take their name from the earlier block below.
    spread = F.coalesce("block", F.to_binary(F.hex(F.xxhash64("doc_id", "digest", "pos")), F.lit("hex")))
    named = stored(_ranked(sent.withColumn("key", spread), ["key"]).select(
        "doc_id", "digest", "blocks", "pos", F.when(first, F.col("name")).alias("name"), "like_id", "like_digest", "like_pos"), "block-names")
    here = named.where("name is not null").dropDuplicates(["doc_id", "digest", "pos"]).select(
        F.col("doc_id").alias("i"), F.col("digest").alias("d"), F.col("pos").alias("p"), F.col("name").alias("given"))
    again = named.where("name is null").join(
        here, F.col("like_id").eqNullSafe(F.col("i")) & (F.col("like_digest") == F.col("d")) & (F.col("like_pos") == F.col("p")))
    names = stored(named.where("name is not null").select("doc_id", "digest", "blocks", "pos", "name").unionAll(
        again.select("doc_id", "digest", "blocks", "pos", "given")), "all-block-names")
    copies = names.where("pos = 0").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    whole = names.where("blocks = 1").select("doc_id", "digest", "blocks", "name").distinct()
    width = names.agg(F.max("blocks")).first()[0] or 1
    level = names.where("blocks > 1")
    while width > 1:
        width = -(-width // 2)
        pairs = stored(level.groupBy("doc_id", "digest", "blocks", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")), "name-pairs")
        distinct = stored(_ranked(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        level = pairs.join(distinct, ["left", "right"]).select("doc_id", "digest", "blocks", "pos", "name")
    if level is not None:
        whole = whole.unionAll(level.select("doc_id", "digest", "blocks", "name"))
    return whole.join(copies.select(F.col("doc_id").alias("i"), F.col("digest").alias("d"), "copies"),
                      F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d"))).drop("i", "d")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id with an equal text),
    ``group_size`` (rows with that text), ``kept`` (true for one row of each text) and ``digest``.

    Texts are equal when they are identical after each run of white space has become one space; null
    is an empty text. Of repeated rows with the smallest id, one is kept. Rows without an id are kept
    only where their whole group has none. An empty table gives no rows; other columns are ignored.
    """
    found = stored(text_identities(docs, id_col, text_col), "text-identities")
    groups = stored(found.groupBy("blocks", "name").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    rows = found.join(groups, ["blocks", "name"], "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                       (F.col("doc_id").eqNullSafe(keep) & (F.col("copy") == 1)).alias("kept"), "digest")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact_duplicates(table(spark, tables, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
