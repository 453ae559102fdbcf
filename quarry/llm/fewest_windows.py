"""Packing token sequences into the fewest windows by the sum-of-squares rule.

A window is open while it has a gap left. Each piece goes where the sum, over all gap sizes, of the
squared number of open windows with that gap becomes smallest; so gaps of every size stay in reach and
nearly all windows end up full. Pieces of one length are alike, so the rule is applied to the number of
pieces of each length, a table no larger than the window: in rounds that each place an equal share of
every length. At the end, the pieces of windows that are still open are placed once more, longest first,
each into the smallest gap. Spark cuts and counts the pieces, and deals them to their places in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, vocabulary_path
from quarry.llm.words import slices
from quarry.session import stored
from quarry.tables import table

ROUNDS = 32
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_RANK_BITS = 44


def _pieces(path: str, window: int, end_id: int):
    """Cut texts into pieces and number the pieces of each length within the task (``nth``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                ids, cuts = encoder(path).encode(part.column(1))
                rows = []
                for doc_id, x, y in zip(part.column(0).to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    own = np.append(ids[x:y], end_id).astype("<u4")
                    start = 0
                    for piece, end in enumerate(range((len(own) - 1) % window + 1, len(own) + 1, window)):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own[start:end]), task, seen[end - start]))
                        seen[end - start] += 1
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i in (1, 5) else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return cut


class OpenWindows:
    """Windows under way by gap. Windows with the same pieces are held together, as their number and a
    chain of lengths, the latest first."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)
        self.alike: list[list[tuple[int, tuple]]] = [[] for _ in range(window + 1)]

    def sum_of_squares_gap(self, length: int) -> int:
        """The gap to fill with a piece of ``length`` so that the squared counts become smallest. A window that goes
        from one gap to another changes their sum by 2 * (left - taken + 1); full and new windows aren't counted,
        which saves 1."""
        taken = np.where(self.count[length:] > 0, self.count[length:], -(1 << 60))
        taken[-1] = 0
        left = self.count[:len(taken)].copy()
        left[0] = 0
        change = 2 * (left - taken)
        change[[0, -1]] -= 1
        return int(np.argmin(change)) + length

    def smallest_gap(self, length: int) -> int:
        fits = np.flatnonzero(self.count[length:self.window])
        return int(fits[0]) + length if len(fits) else self.window

    def place(self, length: int, pieces: int, choose) -> None:
        """Put so many pieces of one length into windows, each time as many as the chosen gap takes. No more new
        windows are opened at once than the pieces fill by themselves."""
        while pieces:
            gap = choose(length)
            times, chain = (-(-pieces // (self.window // length)), ()) if gap == self.window else self.alike[gap].pop()
            if times > pieces:
                self.alike[gap].append((times - pieces, chain))
                times = pieces
            if gap < self.window:
                self.count[gap] -= times
            self.alike[gap - length].append((times, (length, chain)))
            self.count[gap - length] += times
            pieces -= times


def _lengths(chain: tuple) -> list[int]:
    out = []
    while chain:
        length, chain = chain
        out.append(length)
    return out[::-1]


def plan_windows(counts: dict[int, int], window: int, rounds: int = ROUNDS) -> list[tuple[int, list[int]]]:
    """Windows that take all pieces, as (number of windows, lengths in each); ``counts`` has the pieces by length."""
    state = OpenWindows(window)
    longest_first = sorted(counts.items(), reverse=True)
    for r in range(rounds):
        for length, n in longest_first:
            state.place(length, n * (r + 1) // rounds - n * r // rounds, state.sum_of_squares_gap)
    full = state.alike[0]
    again: dict[int, int] = {}
    for times, chain in (group for groups in state.alike[1:] for group in groups):
        for length in _lengths(chain):
            again[length] = again.get(length, 0) + times
    rest = OpenWindows(window)
    for length, n in sorted(again.items(), reverse=True):
        rest.place(length, n, rest.smallest_gap)
    before, after = int(state.count[1:].sum()), int(rest.count.sum())
    last = rest if after < before else state
    return [(times, _lengths(chain)) for groups in ([full] if last is rest else []) + last.alike for times, chain in groups]


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length and first rank as one key, first rank, sequence, offset) in order of the key: the pieces of
    one length from that rank on go to consecutive sequences."""
    rows, given, sequences = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for n in lengths:
            first = given.get(n, 0)
            rows.append(((n << _RANK_BITS) + first, first, sequences, offset))
            given[n] = first + times
            offset += n
        sequences += times
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 4)


def _deal(places):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, sequence, offset = places.value.T
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            at = np.searchsorted(key, (length << _RANK_BITS) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return deal


def pack_fewest(docs: DataFrame, window: int = 1024, end_id: int = 2, vocabulary: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``,
    its place there.

    A document is its text's ids and ``end_id``; a null text is empty, so it has one id. Documents that fit
    into a window stay whole. Longer ones are cut into full windows, after a first piece with the rest.
    Repeated rows are packed as often as they occur, rows without an id too; an empty table gives no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(vocabulary_path(vocabulary), window, end_id), _PIECES), "window-pieces")
    held = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_windows(counts, window)))
    # A piece's rank among all of its length: its number in its task, after those of earlier tasks.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_deal(places), _PLACED)


def documents_in_fewest_windows(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into as few sequences of at most 1,024 tokens as the rule finds."""
    return pack_fewest(table(spark, tables, "documents"))
