"""Hard negatives: for each anchor and each of its nearest rows of the same label, the best rows of other
labels whose score lies in a window below that positive's score.

Vectors are whole numbers, so scores are exact. Anchors are broadcast in chunks of about CHUNK_VALUES components, and every
task multiplies its own rows with them in tiles by Strassen's recursion. Per anchor a task keeps one heap
of positives, and in a second pass one heap per positive for its window; heaps of different tasks are merged
by Spark. Rows and anchors are sorted by label, so the first pass skips tiles without a common label and
the second one tiles of a single label, and each score is computed about once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import top_n_per_group
from quarry.session import new_folder
from quarry.tables import table

CHUNK_VALUES = 3_200_000
BATCH_VALUES = 4_000_000
HEAP_VALUES = 64
TILE_ANCHORS, TILE_ROWS = 512, 2048
LEAF = 32
LARGEST = 1 << 26
_WORST, _NO_ID = -(1 << 62), (1 << 63) - 1
_HELD = "slot long, place int, score long, id long"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact int64 product of two int64 matrices by Strassen's seven products of halves. Odd sizes are
    padded with zeros. Small blocks are multiplied in floating point where no sum can leave its exact range."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        exact = not a.size or not b.size or k * int(np.abs(a).max()) * int(np.abs(b).max()) < 1 << 53
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if exact else a @ b
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (p, q), r = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:p, :q], a[:p, q:], a[p:, :q], a[p:, q:]
    b11, b12, b21, b22 = b[:q, :r], b[:q, r:], b[q:, :r], b[q:, r:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * p, 2 * r), np.int64)
    out[:p, :r] = m1 + m4 - m5 + m7
    out[:p, r:] = m3 + m5
    out[p:, :r] = m2 + m4
    out[p:, r:] = m1 - m2 + m3 + m6
    return out[:m, :n]


class Heaps:
    """The best (score, id) pairs of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.score = np.full((slots, size), _WORST, np.int64)
        self.id = np.full((slots, size), _NO_ID, np.int64)

    def push(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        worst = self.score[slot, -1]
        enters = (score > worst) | ((score == worst) & (ids < self.id[slot, -1]))
        slot, score, ids = slot[enters], score[enters], ids[enters]
        touched = np.unique(slot)
        slot = np.concatenate([slot, np.repeat(touched, self.size)])
        score = np.concatenate([score, self.score[touched].ravel()])
        ids = np.concatenate([ids, self.id[touched].ravel()])
        order = np.lexsort((ids, -score, slot))
        begins = np.searchsorted(slot[order], touched)
        best = order[begins[:, None] + np.arange(self.size)]
        self.score[touched], self.id[touched] = score[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.score > _WORST)
        return pa.RecordBatch.from_arrays([pa.array(slot), pa.array(place.astype(np.int32)), pa.array(self.score[slot, place]),
                                           pa.array(self.id[slot, place])], ["slot", "place", "score", "id"])


def whole_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every component as int64, one row per vector, shorter ones filled up with zeros;
    and which vectors are usable: not null, and all components finite and below LARGEST in size."""
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    present = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(present, lengths, 0)
    flat = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(vectors)), lengths)
    bad = ~(np.abs(flat) <= LARGEST)
    usable = present.copy()
    usable[row[bad]] = False
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.where(bad, 0, flat)
    return out, usable


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about BATCH_VALUES components, however long the vectors are."""
    for batch in batches:
        ends = batch.column("vector").offsets.to_numpy()[1:] if len(batch) else []
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + BATCH_VALUES, "right")))
            yield batch.slice(at, to - at)
            at = to


def _usable_rows(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole vectors of a batch's usable rows, sorted by label."""
    vectors, usable = whole_vectors(batch.column("vector"), scale)
    usable = np.flatnonzero(usable)
    order = usable[np.argsort(batch.column("label").to_numpy()[usable], kind="stable")]
    return batch.column("id").to_numpy()[order], batch.column("label").to_numpy()[order], vectors[order]


def _tiles(anchors: tuple, rows: tuple, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of each tile with the anchors' and the rows' places, without tiles that hold no pair of the kind wanted."""
    (_, anchor_labels, anchor_vectors), (_, labels, vectors) = anchors, rows
    width = max(anchor_vectors.shape[1], vectors.shape[1])
    anchor_vectors, vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (anchor_vectors, vectors))
    for i in range(0, len(anchor_labels), TILE_ANCHORS):
        for j in range(0, len(labels), TILE_ROWS):
            a, b = anchor_labels[i:i + TILE_ANCHORS], labels[j:j + TILE_ROWS]
            apart = a[-1] < b[0] or b[-1] < a[0]
            if apart if same_label else a[0] == a[-1] == b[0] == b[-1]:
                continue
            yield np.arange(i, i + len(a)), np.arange(j, j + len(b)), multiply(anchor_vectors[i:i + len(a)], vectors[j:j + len(b)].T)


def _positives(shared, positives: int, scale: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        heaps = Heaps(len(anchors[0]), positives)
        for batch in _parts(batches):
            rows = _usable_rows(batch, scale)
            for a, b, scores in _tiles(anchors, rows, same_label=True):
                at, of = np.nonzero(scores >= heaps.score[a, -1][:, None])
                other = (anchors[1][a[at]] == rows[1][b[of]]) & (anchors[0][a[at]] != rows[0][b[of]])
                at, of = at[other], of[other]
                heaps.push(a[at], scores[at, of], rows[0][b[of]])
        yield heaps.rows()

    return find


def _negatives(shared, low: np.ndarray, high: np.ndarray, negatives: int, scale: int):
    """``low`` and ``high``: the window of each positive, a row per anchor and a column per positive."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, width = shared.value, low.shape[1]
        heaps = Heaps(low.size, negatives)
        for batch in _parts(batches):
            rows = _usable_rows(batch, scale)
            for a, b, scores in _tiles(anchors, rows, same_label=False):
                least = np.maximum(low[a], heaps.score.reshape(*low.shape, negatives)[a, :, -1])
                at, of = np.nonzero(scores >= least.min(axis=1)[:, None])
                other = anchors[1][a[at]] != rows[1][b[of]]
                at, of = at[other], of[other]
                score = scores[at, of]
                for k in range(width):
                    inside = (score >= least[at, k]) & (score <= high[a[at], k])
                    heaps.push(a[at[inside]] * width + k, score[inside], rows[0][b[of[inside]]])
        yield heaps.rows()

    return find


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per anchor, positive and hard negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Each component x counts as ``floor(scale * x)``, and a score is the inner product with the anchor. An
    anchor's positives are its best ``positives`` rows of the same label. A positive's negatives are the best
    ``negatives`` rows of other labels that score between ``low_percent`` and ``high_percent`` of it, both
    included. Ties go to smaller ids.

    Rows without an id or a label, without a vector, or with a component that is null, not finite or beyond
    LARGEST after scaling take no part. Missing components of shorter vectors count as 0. Repeated rows each
    count, but no row with the anchor's id is its partner. An empty table or one without anchors gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_anchor.isNotNull() & F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"))
    candidates = rows.select("id", "label", "vector")
    values = rows.where("is_anchor").agg(F.sum(F.greatest(F.size("vector"), F.lit(HEAP_VALUES)))).first()[0] or 0
    chunks = -(-values // CHUNK_VALUES)
    folder = new_folder(spark, "hard-negatives")
    spark.createDataFrame([], _FOUND).write.parquet(folder)
    for chunk in range(chunks):
        mine = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("id", "vector"), F.lit(chunks)) == chunk)).select("id", "label", "vector")
        batches = mine.toArrow().combine_chunks().to_batches()
        anchors = _usable_rows(batches[0], scale) if batches else ([],)
        if not len(anchors[0]):
            continue
        shared = spark.sparkContext.broadcast(anchors)
        best = candidates.mapInArrow(_positives(shared, positives, scale), _HELD)
        best = _merged(best, ["slot"], positives).toPandas()
        score = np.full((len(anchors[0]), positives), _WORST, np.int64)
        score[best["slot"], best["rank"] - 1] = best["score"]
        # In whole numbers: low_percent * p <= 100 * n <= high_percent * p. Without a positive no score fits.
        found = score > _WORST
        low = np.where(found, -(-low_percent * np.where(found, score, 0) // 100), -_WORST)
        high = np.where(found, high_percent * np.where(found, score, 0) // 100, _WORST)
        held = candidates.mapInArrow(_negatives(shared, low, high, negatives, scale), _HELD)
        held = _merged(held.withColumn("window", F.col("slot")), ["window"], negatives)
        best["window"] = best["slot"] * positives + best["rank"] - 1
        best["anchor_id"] = anchors[0][best["slot"]]
        pairs = spark.createDataFrame(best[["window", "anchor_id", "id", "score"]],
                                      "pair long, anchor_id long, positive_id long, positive_score long")
        held.join(pairs, held["window"] == pairs["pair"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema(_FOUND).parquet(folder)


def _merged(held: DataFrame, slot: list[str], size: int) -> DataFrame:
    """The heaps of all tasks as one per slot, with the place of each entry as ``rank``."""
    return top_n_per_group(held, slot, [F.col("score").desc(), F.col("id")], size, "row_number", "rank")


def embedding_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``, with the labels of every seventh row moved on by one."""
    rows = table(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
