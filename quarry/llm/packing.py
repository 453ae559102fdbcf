"""Packing token sequences: hierarchical packing over several context sizes.

Documents are cut into full windows and one remainder each. Remainders are routed to tiers by length: over a half
of the window, over a quarter, and the rest, each with a context size of its own. The pieces of a tier open windows
of its size, longest first, and gaps are filled from the longest pieces of shorter tiers that fit. A short window stays
only if it is full to the last token; the pieces of others go into long windows. The plan is made on the number of
remainders of each length, a table no larger than the window, so it takes the same memory for any corpus; Spark
then deals the pieces to their places in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, vocabulary_path
from quarry.llm.words import slices
from quarry.session import stored
from quarry.tables import table

ROWS_PER_RUN = 10_000
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(path: str, window: int, end_id: int):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                ids, cuts = encoder(path).encode(part.column(1))
                rows = []
                for doc_id, x, y in zip(part.column(0).to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    own = np.append(ids[x:y], end_id).astype("<u4")
                    for start in range(0, len(own), window):
                        piece = own[start:start + window]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(own)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return cut


def _next_windows(left: dict[int, int], size: int) -> tuple[int, list[int]]:
    """Take windows of ``size`` out of ``left``, all alike: the longest piece that fits, then for each gap the longest
    again, as often as the pieces last."""
    used: dict[int, int] = {}
    lengths, gap = [], size
    while fits := [n for n in left if n <= gap and left[n] > used.get(n, 0)]:
        n = max(fits)
        used[n] = used.get(n, 0) + 1
        lengths.append(n)
        gap -= n
    times = min(left[n] // k for n, k in used.items())
    for n, k in used.items():
        left[n] -= times * k
        if not left[n]:
            del left[n]
    return times, lengths


def _tiers(counts: dict[int, int], sizes: list[int]) -> list[tuple[int, list[int], int]]:
    left, loose, plan = {n: c for n, c in counts.items() if c}, {}, []
    for size, below in zip(sizes, [*sizes[1:], 0], strict=True):
        while any(n > below for n in left):
            times, lengths = _next_windows(left, size)
            if size == sizes[0] or sum(lengths) == size:
                plan.append((times, lengths, size))
            else:
                for n in lengths:
                    loose[n] = loose.get(n, 0) + times
    while loose:
        plan.append((*_next_windows(loose, sizes[0]), sizes[0]))
    return plan


def plan_windows(counts: dict[int, int], sizes: list[int]) -> list[tuple[int, list[int], int]]:
    """Windows that take all pieces, as (number of windows, lengths in each, context size); ``counts`` has the pieces by
    length and ``sizes`` the context sizes, longest first. The shortest sizes are left out if padding grows by them."""
    plans = [_tiers(counts, sizes[:k]) for k in range(len(sizes), 0, -1)]
    return min(plans, key=lambda plan: sum(times * (size - sum(lengths)) for times, lengths, size in plan))


def pack_documents(docs: DataFrame, window: int = 1024, tiers: int = 3, step_windows: int = 64, end_id: int = 0,
                   vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place there), ``context``, the size of its sequence (``window``, its half, and so on
    for ``tiers`` sizes), and ``step``, the training step of the sequence.

    A document is its text's ids and ``end_id``; a null text is empty, so it has one id. Sequences are
    dealt to steps in the order of the plan, tier by tier, so each step gets its share of every context size and
    mixture of lengths, and costs about the same as ``step_windows`` whole windows. Repeated rows are packed as often as they occur; an empty table gives
    no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(vocabulary_path(vocabulary), window, end_id), _PIECES), "packing-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, given, sequences = [], dict.fromkeys(counts, 0), 0
    tokens = sum(n * c for n, c in counts.items())
    for times, lengths, size in plan_windows(counts, [window >> k for k in range(tiers)]):
        offset = 0
        for n in lengths:
            places.append((n, given[n], given[n] + times, sequences, offset, size))
            given[n] += times
            offset += n
        sequences += times
    plan = spark.createDataFrame(places, "length long, first long, last long, sequence long, offset long, context int")
    # Number the pieces of each length in runs of bounded size, then look up their places.
    runs = F.array(*[F.lit(counts.get(n, 0) // ROWS_PER_RUN + 1) for n in range(window + 1)])
    dealt = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.get(runs, F.col("length").cast("int"))))
    before = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "run").orderBy("doc_id", "start", "ids_crc32")
    ranked = (dealt.withColumn("place", F.row_number().over(within) - 1).join(earlier, ["length", "run"])
              .withColumn("rank", F.col("place") + F.col("earlier")))
    steps = max(1, -(-tokens // (step_windows * window)))
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("last"))).drop(plan["length"])
    sequence = F.col("sequence") + F.col("rank") - F.col("first")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset", "context",
                         F.pmod(sequence, F.lit(steps)).alias("step"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(table(spark, tables, "documents"))
