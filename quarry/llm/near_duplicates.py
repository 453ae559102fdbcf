"""N-gram Jaccard join: which documents are linked by a shingle similarity of 0.8 or more.

The join works in the metric space of Jaccard distances and is exact:

1. Every distinct shingle set is placed in the regions of a few of its shingles: as many of the first
   ones, in an order common to all documents, as make two similar sets share at least one. Shingles
   found to be frequent come last in that order, so common lines don't draw unrelated texts together.
2. The smallest set of each region is its pivot, and the regions of one pivot are one region.
3. A parity sketch of each set gives a lower bound of the distance; sets that can't be near any other
   of their region leave it.
4. The rest meet with their whole sets. In each region, pivots are drawn one after another; a set near a pivot
   is linked with it, and by the triangle inequality a set can only be near another one whose distance
   from the pivot differs by no more than the allowed distance. Regions split that way until nothing
   is undecided. Large regions are joined in pairs of blocks, so no task gathers one whole.

Pivots drawn from the whole corpus would not divide it: unrelated texts are all at distance 1 from
each other. Hence regions start from shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.frequent import most_frequent
from quarry.llm.words import mix, shingle_sets, slices, word_hashes
from quarry.session import stored
from quarry.tables import table

WORDS, PERCENT = 5, 80
FREQUENT, FREQUENT_MOST = 32, 1_000_000
BLOCK_MEMBERS = 2000


def _key(shingles: np.ndarray) -> int:
    """Name of a shingle set; 0 for the empty one."""
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))).view(np.int64)) if len(shingles) else 0


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of ``batch`` with the shingle sets of their texts."""
    for a, b in slices(batch.column(1)):
        part = batch.slice(a, b - a)
        yield part, shingle_sets(*word_hashes(part.column(1)), words)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each class of shingles, telling whether the set has an odd number of them. Of two
    sketches of one length, every differing bit stands for a shingle that only one set has."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    while len(sketch) > size:
        sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
    return sketch


def _near(shared: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def _first_shingles(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """So many shingles that a set with ``percent`` in common has one of its own first ones among them."""
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        shingles = np.concatenate((shingles[~late], shingles[late]))
    return shingles[:len(shingles) - -(-len(shingles) * percent // 100) + 1]


def _undecided(members: pd.DataFrame, percent: int) -> np.ndarray:
    """Marks members that, judged by sizes and sketches, can be near another one."""
    size, sketches = members["n"].to_numpy(), [np.frombuffer(s, np.uint8) for s in members["sketch"]]
    alive = np.zeros(len(members), bool)
    for length in {len(s) for s in sketches}:  # a similar set has the same length or the next
        both = [i for i, s in enumerate(sketches) if len(s) in (length, 2 * length)]
        bits = np.stack([_folded(sketches[i], length) for i in both])
        both, n = np.array(both), size[both]
        for k in range(len(both) - 1):
            fits = np.flatnonzero(100 * np.minimum(n[k], n[k + 1:]) >= percent * np.maximum(n[k], n[k + 1:])) + k + 1
            if len(fits) and not (alive[both[k]] and alive[both[fits]].all()):
                differ = np.bitwise_count(bits[fits] ^ bits[k]).sum(axis=1, dtype=np.int64)
                found = fits[differ * (100 + percent) <= (100 - percent) * (n[k] + n[fits])]
                alive[both[found]] = True
                alive[both[k]] |= len(found) > 0
    return alive


def region_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (positions) that connect ``sets`` just as all pairs with that similarity would."""
    size = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    # Which sets have each shingle, so that a pivot is compared with all sets at once.
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    allowed = 1 - percent / 100 + 1e-9
    # Sets that still have to be compared with each other, smallest first.
    open_regions = [np.argsort(size, kind="stable")]
    while open_regions:
        region = open_regions.pop()
        if len(region) < 2 or (group[region] == group[region[0]]).all():
            continue
        pivot, rest = region[0], region[1:]
        first, last = np.searchsorted(flat, sets[pivot]), np.searchsorted(flat, sets[pivot], "right")
        count = last - first
        having = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[having], minlength=len(sets))[rest]
        for i in rest[_near(shared, size[pivot], size[rest], percent)]:
            if group[i] != group[pivot]:
                links.append((int(pivot), int(i)))
                group[group == group[i]] = group[pivot]
        distance = 1 - shared / (size[pivot] + size[rest] - shared)
        # The pivot is done. Where sorted distances leave a gap wider than allowed, no link can cross it.
        order = np.argsort(distance, kind="stable")
        gaps = np.flatnonzero(np.diff(distance[order]) > allowed) + 1
        open_regions.extend(np.sort(part) for part in np.split(rest[order], gaps))
    return links


def _blocked(members: DataFrame, region: str, key: str) -> DataFrame:
    """Members with a ``block``: each region whole, or every pair of its blocks if it is large."""
    large = members.groupBy(F.col(region).alias("large")).agg(F.count(F.lit(1)).alias("size")).where(
        F.col("size") > BLOCK_MEMBERS).withColumn("blocks", F.ceil(F.col("size") * 2 / BLOCK_MEMBERS).cast("int"))
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.concat_ws("-", F.least(own, other), F.greatest(own, other)))
    return (members.join(large, F.col(region) == F.col("large"), "left")
            .withColumn("block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(""))).otherwise(pairs)))
            .drop("large", "size", "blocks"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, the smallest id it
    reaches by links, and ``text_hash``, Spark's xxhash64 of the text, which tells rows with one id apart.

    A document's set has its distinct shingles of ``words`` lower-cased words; with fewer words, the
    whole sequence is the one shingle. Two documents are linked when their sets have at least ``percent``
    of their union in common. Texts that are null or without words have no set and no links. Repeated
    rows are equal in all columns of the result; a row without an id belongs to its component but never
    names it unless no member has an id. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, words):
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array([_key(s) for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()),
                    pa.array(map(parity_sketch, sets), pa.binary())], ["doc_id", "text_hash", "key", "n", "sketch"])

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch, words):
                distinct = {_key(s): s for s in sets}
                found, times = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[times > 1].view(np.int64)), pa.array(times[times > 1])], ["shingle", "n"])

    described = stored(texts.mapInArrow(describe, "doc_id long, text_hash long, key long, n long, sketch binary"), "shingle-sets")
    counted = texts.mapInArrow(count_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # Any order of shingles gives the same links, so a fixed limit here only bounds memory.
    top = most_frequent(stored(counted.where(F.col("n") >= FREQUENT), "frequent-shingles"), FREQUENT_MOST)
    frequent = docs.sparkSession.sparkContext.broadcast(np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch, words):
                distinct = {_key(s): s for s in sets if len(s)}
                first = [_first_shingles(s, frequent.value, percent) for s in distinct.values()]
                keys = np.repeat(np.fromiter(distinct, np.int64, len(distinct)), [len(f) for f in first])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*first, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(keys)],
                                                 ["shingle", "key"])

    def pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(region, key) for sorted rows: of each shingle with two sets or more, the smallest is the pivot."""
        shingle, pivot, last = None, None, None
        for batch in batches:
            s, k = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.append(shingle != s[0], s[1:] != s[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(s)), -1))
            p = np.where(start >= 0, k[start], pivot if pivot is not None else 0)
            again = (k != p) & ~((k == np.append(last if last is not None else 0, k[:-1])) & ~new)
            shingle, pivot, last = s[-1], p[-1], k[-1]
            found = np.unique(np.stack([p[again], k[again]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["region", "key"])

    placed = texts.mapInArrow(place, "shingle long, key long").repartition("shingle").sortWithinPartitions("shingle", "key")
    members = stored(placed.mapInArrow(pivots, "region long, key long").distinct(), "region-members")
    members = members.unionAll(members.select("region", F.col("region").alias("key")).distinct())
    one_each = described.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    one_each = stored(one_each, "distinct-sets")

    def undecided(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.loc[_undecided(rows, percent), ["region", "key"]]

    sketched = _blocked(members, "region", "key").join(one_each.select("key", "n", "sketch"), "key")
    alive = stored(sketched.groupBy("region", "block").applyInPandas(undecided, "region long, key long").distinct(), "undecided")
    needed = alive.select("key").distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch, words):
                yield pa.RecordBatch.from_arrays([pa.array([_key(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "shingles"])

    # The text of one document for each set that is needed, found by the document's id.
    chosen = one_each.join(needed, "key", "left_semi").select("doc_id")
    sets = texts.join(chosen, texts["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi").mapInArrow(
        whole, "key long, shingles binary").dropDuplicates(["key"])

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        found = region_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        return pd.DataFrame({"a": [keys[a] for a, _ in found], "b": [keys[b] for _, b in found]}, dtype="int64")

    links = _blocked(alive, "region", "key").join(sets, "key").groupBy("region", "block").applyInPandas(linked, "a long, b long")
    roots = stored(connected_components(links), "set-components")
    # A component's name is the smallest id of any document of its sets.
    ids = one_each.select("key", "doc_id").join(roots.withColumnRenamed("node", "key"), "key", "left")
    ids = stored(ids.withColumn("root", F.coalesce("root", "key")), "sets-of-components")
    names = stored(ids.where("root <> key").select("root").distinct().join(ids, "root").groupBy("root").agg(
        F.min("doc_id").alias("least")), "component-names")
    named = ids.join(names, "root", "left").select("key", F.coalesce("least", "doc_id").alias("component_id"))
    return described.join(named, "key", "left").select("doc_id", F.col("n").alias("n_shingles"),
                                                       F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_hash")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of all documents under a five-word shingle similarity of 0.8."""
    return near_duplicates(table(spark, tables, "documents"))
