"""Sharding: a minimax contiguous partition of ordered atomic groups.

Rows with equal texts form one group that is never split. Groups are put in the order of their
text's hash, and the order is cut into a given number of contiguous shards whose largest total size
is as small as possible: a binary search over the shard capacity, each candidate checked greedily.

The driver never sees all groups. It searches over blocks of neighbouring groups, a bounded
number of them, in which each large group is a block of its own. It asks Spark for finer blocks only
where a cut can fall, until those blocks are single groups; the capacity found is the smallest for the
groups themselves.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored
from quarry.tables import table

FIRST_BITS, MORE_BITS = 14, 10
TRIED = 4
# A group of at least this part of an equal share is large.
LARGE = 1 / 64
ROWS_PER_RUN = 50_000


def _greedy(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Number of blocks up to the end of each shard when each takes all that fits; None if blocks are left."""
    cuts, filled = [], 0
    for _ in range(shards):
        cuts.append(bisect_right(ends, filled + capacity))
        filled = ends[cuts[-1] - 1] if cuts[-1] else 0
    return cuts if filled == ends[-1] else None


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The smallest shard capacity for blocks whose running totals are ``ends``."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity``, each as near as the others allow to an equal share of what is left.

    ``first[k]`` is the earliest end of shard k from which the rest still fits."""
    first = [len(ends)]
    for _ in range(shards - 1):
        first.append(bisect_left(ends, ends[first[-1] - 1] - capacity) + 1 if ends[first[-1] - 1] > capacity else 0)
    cuts, filled = [], 0
    for k, least in zip(range(shards, 0, -1), reversed(first), strict=True):
        most = bisect_right(ends, filled + capacity)
        goal = filled + (ends[-1] - filled) / k
        near = bisect_left(ends, goal)
        if near < len(ends) and ends[near] - goal <= goal - (ends[near - 1] if near else 0):
            near += 1
        cuts.append(min(max(near, least, cuts[-1] if cuts else 0), most))
        filled = ends[cuts[-1] - 1] if cuts[-1] else 0
    return cuts


def _reach(ends: list[int], single: list[bool], capacity: int, shards: int) -> list[int]:
    """How far each shard could get if all blocks but the ``single`` groups could be cut anywhere."""
    reached, filled = [], 0
    for _ in range(shards):
        full = bisect_right(ends, filled + capacity)
        if full == len(ends) or single[full]:
            filled = ends[full - 1] if full else 0
        else:
            filled += capacity
        reached.append(filled)
    return reached


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftleft(F.shiftright(key, 64 - bits), 64 - bits) if bits < 64 else key


def _blocks(groups: DataFrame, large: DataFrame, bits: int, inside: list[tuple[int, int]] | None = None) -> list[tuple[int, int, int, int]]:
    """(first key, last key, bytes, groups) of blocks in key order. The groups of a block share the key's first
    ``bits`` bits; a ``large`` one is a block by itself, and those before and after it are apart."""
    if inside is not None:
        groups = groups.where(reduce(lambda a, b: a | b, [F.col("key").between(a, b) for a, b in inside]))
    marks = large.groupBy(_prefix(F.col("key"), bits).alias("low")).agg(F.collect_list("key").alias("marks"))
    passed = F.expr("coalesce(aggregate(marks, 0, (n, m) -> n + int(m <= key) + int(m < key)), 0)")
    found = (groups.withColumn("low", _prefix(F.col("key"), bits)).join(F.broadcast(marks), "low", "left").groupBy("low", passed.alias("passed"))
             .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).collect())
    return sorted((r["first"], r["last"], r["bytes"], r["n"]) for r in found)


def minimax_cuts(groups: DataFrame, shards: int) -> tuple[list[int], int]:
    """First key of every shard but shard 0, and the smallest capacity, for ``groups`` (key, bytes)."""
    total = groups.agg(F.sum("bytes")).first()[0]
    if not total:
        return [], 0
    found = groups.where(F.col("bytes") >= LARGE * total / shards).select("key").collect()
    large = groups.sparkSession.createDataFrame(found, "key long")
    blocks = _blocks(groups, large, FIRST_BITS)
    while True:
        ends, single = list(accumulate(b[2] for b in blocks)), [b[3] == 1 for b in blocks]
        high = smallest_capacity(ends, shards)
        low = bisect_left(range(high), True, lo=-(-total // shards), key=lambda c: _reach(ends, single, c, shards)[-1] == total)
        # Split the blocks that cuts fall into with some of the capacities in question.
        cut: set[int] = set()
        for capacity in {low + (high - low) * i // TRIED for i in range(TRIED)}:
            filled = 0
            for most in _reach(ends, single, capacity, shards):
                whole = bisect_right(ends, filled + capacity)
                filled = ends[whole - 1] if whole else 0
                cut.update(i for i in (whole, bisect_right(ends, most)) if i < len(ends) and not single[i])
        if low == high or not cut:
            cuts = even_cuts(ends, high, shards)[:-1]
            return [blocks[c][0] if c < len(blocks) else 2**63 for c in cuts], high
        shared = {i: 64 - (blocks[i][0] ^ blocks[i][1]).bit_length() for i in cut}  # bits that a block's keys share
        bits = min(64, min(shared.values()) + MORE_BITS)
        split = {i for i in cut if shared[i] < bits}
        finer = _blocks(groups, large, bits, [blocks[i][:2] for i in sorted(split)])
        blocks = sorted([b for i, b in enumerate(blocks) if i not in split] + finer)


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` from 0 and ``slot``, its place in the shard, without gaps from 0.

    Equal texts share a shard; a null text counts as empty. Slots follow a hash of id and text in
    runs of bounded length, each numbered by itself, so neither a shard nor a group of copies is
    sorted in one task. Repeated rows each get a slot of their own; an empty table gives no rows.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sharding-rows")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "sharding-groups")
    firsts, _ = minimax_cuts(groups, shards)
    shard = reduce(lambda a, b: a + b, [(F.col("key") >= F.lit(k)).cast("int") for k in firsts if k < 2**63], F.lit(0))
    runs = max(1, rows.count() // (shards * ROWS_PER_RUN))
    placed = rows.withColumn("shard", shard).withColumn("run", F.pmod(F.xxhash64("doc_id", "key"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "key")
    return (placed.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    placed = shard_documents(table(spark, tables, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
