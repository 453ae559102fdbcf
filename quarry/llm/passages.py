"""Repeated passages by collinear chaining.

Texts are sampled for seeds, short runs of words chosen so that every common stretch of SPAN words has
one in both texts. Spark brings equal seeds together. A text that repeats a seed is not matched with all
others, but with the first text that has the seed and with the first one for each longer stretch of words
around it. So every repeated stretch of LEAST_WORDS words is matched with a text that has all of it, even
if its middle is common elsewhere. The matches of two texts are chained: in ascending
order in both, at a cost for the words skipped, with a Fenwick tree that finds the best chain to
extend. Chains are then aligned word by word, which gives the passages and their number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import EXACT, mix, ngrams, slices, word_hashes
from quarry.tables import table

SEED, WINDOW = 8, 16
SPAN = SEED + WINDOW - 1
# Each seed carries one byte for each of so many words before and from its start on, for the alignment.
BEFORE, AFTER = 32, 40
MOST_SKIPPED, SKIP_COST = 40, 0.25
LEAST_WORDS, MOST_EDITS = 40, 0.2
# The ends of a passage go on past an edit if so many words agree after it, for each word edited.
AGREE_AFTER = 5
_PLACES = np.random.default_rng(9).integers(1, 2**63, BEFORE + AFTER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CONTEXT = [f"c{k}" for k in range((BEFORE + AFTER) // 8)]
_OTHER = [f"o{k}" for k in range((BEFORE + AFTER) // 8)]
_MATCH = ["doc_id", "pos", *_CONTEXT, "other_id", "other_pos", *_OTHER]
_PASSAGE = "doc_id long, start long, words long, other_id long, other_start long, other_words long, edits long"


def seeds(words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the smallest seed in every window of WINDOW seeds within a text."""
    grams = ngrams(words, SEED)
    if len(grams) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(len(grams) - WINDOW + 1)
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1) + at
    text_end = cuts[np.searchsorted(cuts, at, "right")]
    chosen = np.unique(least[at + SPAN <= text_end])
    return grams[chosen], chosen


def _first_like(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row its counterpart in the first text with the same key: the n-th occurrence in a text has the
    n-th in the first one, or its last. Rows of the first text have themselves. Rows are in order of texts."""
    order, at = np.argsort(key, kind="stable"), np.arange(len(key))
    key, doc = key[order], doc[order]
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    new_text = new | np.append(True, doc[1:] != doc[:-1])[:len(key)]
    first = np.maximum.accumulate(np.where(new, at, 0))
    begin = np.maximum.accumulate(np.where(new_text, at, 0))
    times = np.bincount(first[begin == first], minlength=len(key))
    like = np.empty(len(key), np.int64)
    like[order] = order[first + np.minimum(at - begin, times[first] - 1)]
    return like


def _context(rows: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """The carried words of each row, one byte each."""
    return np.ascontiguousarray(rows[columns].to_numpy()).view(np.uint8).reshape(len(rows), BEFORE + AFTER)


def _pairs(rows: pd.DataFrame, own: np.ndarray, like: np.ndarray) -> pd.DataFrame:
    """Matches of the rows ``own`` with the rows ``like``."""
    other = rows[["doc_id", "pos", *_CONTEXT]].iloc[like].reset_index(drop=True)
    return pd.concat([rows[["doc_id", "pos", *_CONTEXT]].iloc[own].reset_index(drop=True),
                      other.set_axis(["other_id", "other_pos", *_OTHER], axis=1)], axis=1)


def _split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows of the first text of each seed with its carried words, and all other rows matched with them."""
    rows = rows.sort_values(["doc_id", "pos"], ignore_index=True)
    words, key = _context(rows, _CONTEXT), rows["seed"].to_numpy().view(np.uint64).copy()
    for k in range(BEFORE + AFTER):
        key += EXACT[words[:, k]] * _PLACES[k]
    like = _first_like(key, rows["doc_id"].to_numpy())
    again = like != np.arange(len(rows))
    return rows[~again], _pairs(rows, np.flatnonzero(again), like[again])


def _matched(rows: pd.DataFrame) -> pd.DataFrame:
    """Each row matched with the first text that has its seed, and with the first one for every stretch of SPAN
    and of LEAST_WORDS words that has the seed among its first WINDOW. Every stretch has such a seed."""
    rows = rows.sort_values(["doc_id", "pos"], ignore_index=True)
    seed, doc = rows["seed"].to_numpy(), rows["doc_id"].to_numpy()
    shared = np.isin(seed, seed[_first_like(seed, doc) != np.arange(len(rows))])
    rows, seed, doc = rows[shared], seed[shared].view(np.uint64), doc[shared]
    words, at = _context(rows, _CONTEXT), np.arange(len(rows))
    found = [at * len(rows) + _first_like(seed, doc)]
    for length in (SPAN, LEAST_WORDS):
        key = seed.copy()
        for k in range(BEFORE, BEFORE + length):
            key += EXACT[words[:, k]] * _PLACES[k]
        for start in range(BEFORE, BEFORE - WINDOW, -1):
            inside = np.flatnonzero((words[:, start] != 0) & (words[:, start + length - 1] != 0))
            found.append(inside * len(rows) + inside[_first_like(key[inside], doc[inside])])
            key += EXACT[words[:, start - 1]] * _PLACES[start - 1] - EXACT[words[:, start + length - 1]] * _PLACES[start + length - 1]
    own, like = np.divmod(np.unique(np.concatenate(found)), max(len(rows), 1))
    return _pairs(rows, own[own != like], like[own != like])


def edit_distance(a: bytes, b: bytes) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; one row of the table at a time,
    kept as bits of two integers."""
    if not a:
        return len(b)
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for x in b:
        same = where.get(x, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right = (right << 1 | 1) & full
        up, down = ((left << 1) | ~(diagonal | right)) & full, right & diagonal
    return distance


def best_chains(runs: list[tuple[int, int, int, int]]) -> list[list[int]]:
    """Disjoint chains of ``runs`` (start, end, other start, other end; sorted by start), best first."""
    ends = sorted({r[3] for r in runs})
    rank = {e: i + 1 for i, e in enumerate(ends)}
    tree = [(-np.inf, -1)] * (len(ends) + 1)
    score, before = [0.0] * len(runs), [-1] * len(runs)
    waiting = sorted(range(len(runs)), key=lambda i: runs[i][1])
    entered = 0
    for i, (start, end, other, other_end) in enumerate(runs):
        while entered < len(waiting) and runs[waiting[entered]][1] <= start:  # runs that end before this one begins
            j = waiting[entered]
            entered += 1
            if j >= i:
                continue
            entry, k = (score[j] + SKIP_COST * (runs[j][1] + runs[j][3]), j), rank[runs[j][3]]
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
        best, k = (-np.inf, -1), int(np.searchsorted(ends, other, "right"))
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - SKIP_COST * (start + other)
        score[i] = end - start + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
    chains, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def common_beginning(a: bytes, b: bytes) -> tuple[int, int, int]:
    """Words of ``a`` and of ``b`` up to which they agree but for single edits, and the number of edits; 0 marks
    places outside a text. One or two words may be replaced, inserted or left out where enough agree after them."""
    i = j = edits = 0
    while True:
        while i < len(a) and j < len(b) and a[i] == b[j] != 0:
            i, j = i + 1, j + 1
        for x, y in ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2)):
            n = AGREE_AFTER * max(x, y)
            after = a[i + x:i + x + n]
            if len(after) == n and after == b[j + y:j + y + n] and 0 not in after:
                i, j, edits = i + x, j + y, edits + max(x, y)
                break
        else:
            return i, j, edits


def _passages(rows: pd.DataFrame) -> pd.DataFrame:
    """The passages of all pairs of texts in ``rows``."""
    rows = rows.assign(shift=rows["other_pos"] - rows["pos"]).sort_values(["doc_id", "other_id", "shift", "pos"], ignore_index=True)
    doc, other, shift, pos = (rows[c].to_numpy() for c in ("doc_id", "other_id", "shift", "pos"))
    own, their = _context(rows, _CONTEXT), _context(rows, _OTHER)
    # Runs: matches at one shift, no more than the carried words apart. Words that differ in between are edits.
    step = np.append(np.diff(pos), AFTER + 1)
    new = np.append(True, (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]) | (shift[1:] != shift[:-1]) | (step[:-1] > AFTER))
    differ = ((own != their)[:, BEFORE:] & (np.arange(AFTER) < step[:, None])).sum(axis=1)
    differ[np.append(new[1:], True)] = 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows)) - 1
    pair = np.flatnonzero(np.append(True, (doc[first][1:] != doc[first][:-1]) | (other[first][1:] != other[first][:-1])))
    found = []
    for a, b in zip(pair, np.append(pair[1:], len(first)), strict=True):
        order = sorted(range(a, b), key=lambda r: (pos[first[r]], shift[first[r]]))
        runs = [(int(pos[first[r]]), int(pos[last[r]]) + 1, int(pos[first[r]] + shift[first[r]]), int(pos[last[r]] + shift[first[r]]) + 1) for r in order]
        for chain in best_chains(runs) if len(runs) > 1 else [[0]]:
            parts = [[chain[0]]]
            for i, j in zip(chain, chain[1:], strict=False):
                near = max(runs[j][0] - runs[i][1], runs[j][2] - runs[i][3]) <= MOST_SKIPPED
                parts[-1].append(j) if near else parts.append([j])
            for part in parts:
                at = np.concatenate([np.arange(first[order[i]], last[order[i]] + 1) for i in part])
                edits = differ[at]  # from each match to the next one
                ends = np.cumsum([last[order[i]] + 1 - first[order[i]] for i in part]) - 1
                for i, j, k in zip(part, part[1:], ends, strict=False):
                    lengths = runs[j][0] - runs[i][1] + 1, runs[j][2] - runs[i][3] + 1
                    beyond = max(0, max(lengths) - AFTER)  # words that the match doesn't carry count as edits
                    edits[k] = beyond + edit_distance(*(c[at[k], BEFORE:BEFORE + n].tobytes() for c, n in zip((own, their), lengths, strict=True)))
                waiting = [(0, len(at) - 1)]
                while waiting:
                    low, high = waiting.pop()
                    head, tail, cost = at[low], at[high], int(edits[low:high].sum())
                    left, their_left, edits_left = common_beginning(*(c[head, :BEFORE][::-1].tobytes() for c in (own, their)))
                    right, their_right, edits_right = common_beginning(*(c[tail, BEFORE:].tobytes() for c in (own, their)))
                    start, their_start = int(pos[head]) - left, int(pos[head] + shift[head]) - their_left
                    words, their_words = int(pos[tail]) + right - start, int(pos[tail] + shift[tail]) + their_right - their_start
                    total = cost + edits_left + edits_right
                    if words >= LEAST_WORDS and total <= MOST_EDITS * words:
                        found.append((doc[head], start, words, other[head], their_start, their_words, total))
                    elif words >= LEAST_WORDS and cost:  # too different as a whole: its parts may do
                        worst = low + int(edits[low:high].argmax())
                        waiting += [(worst + 1, high), (low, worst)]
    return pd.DataFrame(found, columns=["doc_id", "start", "words", "other_id", "other_start", "other_words", "edits"], dtype="int64")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of at least LEAST_WORDS words that a text shares, with few edits, with an
    earlier one: ``doc_id``, ``start`` and ``words`` (its place, counted in words), ``other_id``,
    ``other_start`` and ``other_words`` (the same in the other text), and ``edits`` between them.

    Every repetition of a passage is matched with an earlier text that has all of it, so a passage in n texts
    gives n - 1 rows, or more if parts of it also occur in other texts. Repetitions within one text
    are not reported. Rows that are null, without an id, empty or shorter than SPAN words have none;
    rows with the same id count as one text. Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col(id_col).isNotNull())

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of the texts of a batch with the same seed and carried words only the first sends it on; the others are matched with it here."""
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                words, cuts = word_hashes(part.column(1))
                found, at = seeds(words, cuts)
                text = np.searchsorted(cuts, at, "right") - 1
                near = at[:, None] + np.arange(-BEFORE, AFTER)
                inside = (near >= cuts[text][:, None]) & (near < cuts[text + 1][:, None])
                context = np.where(inside, (words[np.clip(near, 0, max(len(words) - 1, 0))] % np.uint64(255) + np.uint64(1)).astype(np.uint8), 0).astype(np.uint8)
                rows = pd.DataFrame(np.ascontiguousarray(context).view(np.int64).reshape(len(at), -1), columns=_CONTEXT)
                rows.insert(0, "pos", at - cuts[text])
                rows.insert(0, "doc_id", part.column(0).to_numpy()[text])
                rows.insert(0, "seed", found.view(np.int64))
                alone, matched = _split(rows)
                both = pd.concat([alone.assign(other_id=0, other_pos=0, **dict.fromkeys(_OTHER, 0)), matched.assign(seed=0)])
                both.insert(0, "matched", np.arange(len(both)) >= len(alone))
                key = mix(np.where(both["matched"], both["doc_id"], both["seed"]).view(np.uint64))
                both.insert(0, "bucket", (key % np.uint64(buckets)).astype(np.int64))
                yield pa.RecordBatch.from_pandas(both[["bucket", "matched", "seed", *_MATCH]], preserve_index=False)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([rows.loc[rows["matched"], _MATCH], _matched(rows[~rows["matched"]])])

    kinds = ", ".join(f"{c} long" for c in _MATCH)
    matches = texts.mapInArrow(sample, f"bucket long, matched boolean, seed long, {kinds}").groupBy("bucket").applyInPandas(match, kinds)
    pair = F.pmod(F.xxhash64("doc_id", "other_id"), F.lit(buckets)).alias("pair")
    return matches.groupBy(pair).applyInPandas(lambda rows: _passages(rows), _PASSAGE)


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of all documents that repeat one of an earlier document."""
    return repeated_passages(table(spark, tables, "documents"))
