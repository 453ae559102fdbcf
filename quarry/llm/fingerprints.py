"""Document fingerprints by consistent weighted sampling.

A text is its words, each weighted by its number of occurrences. Every sample draws for each word two
gamma variables and a uniform one, all fixed by the word, and keeps the word and weight level with the
smallest resulting value. Two texts agree in a sample with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, slices, word_hashes
from quarry.tables import table

SAMPLES = 96
_INDEX_BITS = 10
_AT_ONCE = 512


@lru_cache(maxsize=1)
def _draws() -> list[np.ndarray]:
    """Two tables each of exponentials, exponentials and uniforms. A word takes a row of every table
    by other bits of its hash; sums of two rows give its gamma and uniform variables."""
    random, shape = np.random.default_rng(11), (1 << _INDEX_BITS, SAMPLES)
    return [random.standard_exponential(shape, np.float32) + np.float32(1e-6) if k < 4 else random.random(shape, np.float32) for k in range(6)]


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of SAMPLES 16-bit numbers for each text; texts without words share one row of their own."""
    words, cuts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(cuts))
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[:len(words)])
    weight = np.log(np.diff(np.append(first, len(words)))).astype(np.float32)[:, None]
    words, text = words[first], text[first]
    least = np.full((len(texts), SAMPLES), np.inf, np.float32)
    tables, low, other = _draws(), np.uint64((1 << _INDEX_BITS) - 1), mix(words + np.uint64(1))
    rows = [(w >> np.uint64(shift)) & low for w in (words, other) for shift in (0, 20, 40)]
    for a in range(0, len(words), _AT_ONCE):
        e1, e2, e3, e4, u1, u2 = (t[r[a:a + _AT_ONCE]] for t, r in zip(tables, rows, strict=True))
        e1 += e2  # the scale
        u1 += u2
        u1 -= np.floor(u1, out=u2)  # the uniform shift
        np.divide(weight[a:a + _AT_ONCE], e1, out=e2)
        e2 += u1
        np.floor(e2, out=e2)  # the level of the weight
        e2 -= u1
        e2 += 1
        e2 *= e1
        e3 += e4
        value = np.log(e3, out=e3)
        value -= e2
        own = text[a:a + _AT_ONCE]
        start = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        least[own[start]] = np.minimum(least[own[start]], np.minimum.reduceat(value, start, axis=0))
    return (mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _hex(signature: np.ndarray) -> list[str]:
    return [s.astype(">u2").tobytes().hex() for s in signature]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal, four digits a sample) of every row; a null text is
    empty. The share of samples in which two fingerprints agree estimates the texts' similarity."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_hex(signatures(part.column(1))), pa.string())],
                                                 ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "doc_id long, fingerprint string")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (run, extra, doc_id, text) come in order; each but the extra ones is compared with the next of its run."""
    held: list[tuple] = []
    for batch in batches:
        texts = batch.column(3)
        for a, b in slices(texts):
            rows = held + list(zip(*(c.slice(a, b - a).to_pylist() for c in batch.columns), strict=True))
            pairs = [(x, y) for x, y in zip(rows[:-1], rows[1:], strict=True) if x[0] == y[0] and not x[1]]
            held = rows[-1:]
            if pairs:
                yield _compared([(x[2], x[3] or "", y[3] or "") for x, y in pairs])


def _compared(pairs: list[tuple[int, str, str]]) -> pa.RecordBatch:
    edited = [own[:len(own) - len(own) // 2] + after[:len(own) // 2] for _, own, after in pairs]
    own, after = (signatures(pa.array([p[k] for p in pairs], pa.large_string())) for k in (1, 2))
    changed = signatures(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_arrays([
        pa.array([p[0] for p in pairs], pa.int64()), pa.array([len(p[1]) for p in pairs], pa.int64()),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]), pa.array(_hex(own)), pa.array(_hex(changed)),
        pa.array((own == changed).mean(axis=1)), pa.array((own == after).mean(axis=1)),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to edits: each text against itself with its second half replaced by the
    beginning of the next text in ascending id, and against that next text.

    One row per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (shares of agreeing samples). The next of the
    last text is the one with the smallest id. Null texts are empty; rows without an id come before all
    others, and repeated ids follow one another. An empty table gives no rows.

    Texts are shuffled once, into runs of neighbouring ids; the first text of each run goes to the run
    before it as well.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    bounds = sorted(set(texts.select("doc_id").approxQuantile("doc_id", [k / runs for k in range(1, runs)], 0.2 / runs)))
    run = F.coalesce(F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b <= F.col("doc_id"))), F.lit(0)) \
        if bounds else F.lit(0)
    place = F.coalesce("doc_id", F.lit(-2**63))
    texts = texts.withColumn("run", F.greatest(run, F.lit(0)))
    firsts = sorted((r["run"], r["first"]) for r in texts.groupBy("run").agg(F.min(place).alias("first")).collect())
    # The run before, for the first id of each run; the smallest id also follows the last run.
    before = {first: earlier for (_, first), (earlier, _) in zip(firsts, firsts[-1:] + firsts[:-1], strict=True)}
    also = F.lit(None).cast("int")
    if before:
        also = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[place]
    rows = texts.withColumn("to", F.explode(F.array(F.struct(F.col("run").alias("run"), F.lit(False).alias("extra")),
                                                    F.struct(also.alias("run"), F.lit(True).alias("extra")))))
    rows = rows.where("to.run is not null").select("to.run", "to.extra", "doc_id", "text")
    ordered = rows.repartition(runs, "run").sortWithinPartitions("run", "extra", "doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit of half the text."""
    return fingerprint_sensitivity(table(spark, tables, "documents"))
