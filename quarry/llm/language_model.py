"""Language-model scoring by deleted interpolation.

The probability of a word is a mixture of three estimates: its relative frequency after the word before
it, its relative frequency anywhere, and an equal share for every known word and one unknown one. The
weights of the mixture depend on how often the preceding word occurs: each bucket of frequencies has its
own, learned by expectation-maximisation on counts held out from the estimates.

Every word seen in training is a context. Texts are read once, in portions. A portion sends each of its distinct words
and pairs of neighbouring words once, with its own counts, to where the counts of all portions are added up, and gets
the sums back. So what is shuffled grows with the texts alone, and frequent words weigh no more than others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, slices, word_hashes
from quarry.session import stored
from quarry.tables import table

END, START = np.uint64(1), np.uint64(2)  # not the hash of any word in practice
TRAIN, DELETED, TEST = 0, 1, 2
_PORTION = 2_700_000  # tokens
_SLICE = 4 << 20
_LAYOUT = "doc_ids array<long>, folds array<int>, lengths array<long>, tally binary, tokens binary"


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts (words, then one end each), and how many each text has."""
    words, cuts = word_hashes(texts)
    starts = cuts + np.arange(len(cuts))
    tokens = np.full(starts[-1], END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[starts[1:] - 1] = False
    tokens[inner] = words
    return tokens, np.diff(starts)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, folds, lengths and tokens of the texts of all batches (doc_id, fold, text), about ``_PORTION`` tokens at a time."""
    held, size = [], 0
    joined = lambda: (pa.concat_arrays([x[0] for x in held]), *(np.concatenate([x[k] for x in held]) for k in (1, 2, 3)))
    for batch in batches:
        for a, b in slices(batch.column(2), _SLICE):
            tokens, lengths = _with_ends(batch.column(2).slice(a, b - a))
            if held and size + len(tokens) > _PORTION:
                yield joined()
                held, size = [], 0
            held.append((batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a).to_numpy().astype(np.int8), lengths, tokens))
            size += len(tokens)
    if held:
        yield joined()


def _before(tokens: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """What stands before each token; ``first`` at the start of a text."""
    before = np.roll(tokens, 1)
    before[starts[:-1]] = first
    return before


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the place of each value among them, in less memory than ``np.unique`` takes."""
    order = np.argsort(values)
    found = values[order]
    new = np.append(True, found[1:] != found[:-1])[:len(found)]
    place = np.empty(len(values), np.uint32)
    place[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return found[new], place


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct pairs of a token and the one before it, ascending, and the place of each token's pair."""
    return _numbered(mix(mix(_before(tokens, starts, START)) + tokens))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with all their first bytes before all second ones, as most are small or sorted."""
    data = np.ascontiguousarray(numbers[:, None].view(np.uint8).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    data = (pa.decompress(x[8:], int.from_bytes(x[:8], "little"), codec="zstd") for x in column.to_pylist())
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for x in data]


def _bucket(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context's frequency by powers of two; 0 for words never seen in training."""
    return np.where(counts > 0, np.log2(counts + 1).astype(int) + 1, 0)


def _level(estimates: np.ndarray) -> np.ndarray:
    """Estimates to an eighth of a power of two; those that are equal then are learned from together."""
    return np.where(estimates > 0, np.round(8 * np.log2(np.maximum(estimates, 1e-300))), -9999).astype(np.int32)


def count_in_training(texts: DataFrame) -> DataFrame:
    """The texts (doc_id, fold, text) by portions: ids, folds and lengths, and packed in binary columns the training count
    of each token (``word_counts``) and of each token after the one before it (``pair_counts``). With them come the
    totals of the training texts, and how often each level of estimates, as the other training texts give them,
    occurs in the DELETED texts of the portion (``levels``)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pair_parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (32 << 20) + 1)
    word_parts = pair_parts // 8 + 1
    parts = word_parts + pair_parts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (ids, fold, lengths, tokens) in enumerate(_portions(batches)):
            starts, folds = np.append(0, np.cumsum(lengths)), np.repeat(fold, lengths)
            # A start counts once for each text.
            words, word = _numbered(np.append(tokens, np.full(len(fold), START)))
            pairs, pair = _pairs(tokens, starts)
            # The most frequent words of the portion get the smallest numbers, which compress best.
            tally = np.bincount(word).astype(np.uint32)
            order = np.argsort(-tally.astype(np.int64), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            layout = {"doc_ids": ids.to_pylist(), "folds": fold, "lengths": lengths, "tally": _packed(tally), "tokens": _packed(rank[word[:len(tokens)]])}
            name = f"{task}-{number}-{zlib.crc32(words, zlib.crc32(layout['tokens'])):08x}"
            rows, keeper = [], word_parts + zlib.crc32(name.encode()) % pair_parts
            for first, many, keys, which, of in ((0, word_parts, words, word, np.append(folds, fold)), (word_parts, pair_parts, pairs, pair, folds)):
                n, deleted = (np.bincount(which[x], minlength=len(keys)).astype(np.uint32) for x in (of != TEST, of == DELETED))
                cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(many) >> np.uint64(32), np.arange(many + 1))
                rows += [{"portion": name, "part": first + k, "keys": _packed(keys[a:b]), "n": _packed(n[a:b]), "deleted": _packed(deleted[a:b]),
                          **(layout if first + k == keeper else {})} for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            yield pa.RecordBatch.from_pylist(rows, schema=_DEALT)

    def add_up(rows: pa.Table) -> pa.Table:
        keys = _unpacked(rows["keys"], np.uint64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        found, which = _numbered(np.concatenate(keys))
        n, deleted = (np.bincount(which, np.concatenate(_unpacked(rows[name], np.uint32)), minlength=len(found)).astype(np.int64) for name in ("n", "deleted"))
        of_words = rows["part"][0].as_py() < word_parts
        own = (found != START) & of_words
        totals = [int(n[own].sum()), int(deleted[own].sum()), int((n[own] > 0).sum())]
        for name, values in (("n", n), ("deleted", deleted)):
            rows = rows.set_column(rows.column_names.index(name), name, pa.array([_packed(x) for x in np.split(values[which], cuts)], pa.binary()))
        if not of_words:
            rows = rows.set_column(rows.column_names.index("keys"), "keys", pa.nulls(len(rows), pa.binary()))
        return rows.append_column("totals", pa.array([totals] * len(rows), _LONGS))

    def look_up(rows: pa.Table) -> pa.Table:
        if rows["part"].to_pylist() != list(range(parts)):
            rows = rows.take(np.argsort(rows["part"].to_numpy()))
            if rows["part"].to_pylist() != list(range(parts)):
                raise ValueError("a portion of texts changed between attempts of a task; store the input first")
        total, total_deleted, vocabulary = np.sum(rows["totals"].to_pylist(), axis=0).tolist()
        counts = lambda part: (np.concatenate(_unpacked(part[name], np.int64)) for name in ("n", "deleted"))
        (of_word, of_word_deleted), (of_pair, of_pair_deleted) = counts(rows[:word_parts]), counts(rows[word_parts:])
        words = np.concatenate(_unpacked(rows["keys"][:word_parts], np.uint64))
        layout = rows.filter(rows["tokens"].is_valid())
        fold, lengths = (layout[name].combine_chunks().flatten().to_numpy() for name in ("folds", "lengths"))
        token = np.argsort(-_unpacked(layout["tally"], np.uint32)[0].astype(np.int64), kind="stable")[_unpacked(layout["tokens"], np.uint32)[0]]
        starts = np.append(0, np.cumsum(lengths))
        _, pair = _pairs(words[token], starts)
        start = int(np.searchsorted(words, START))
        word, after = of_word[token], of_pair[pair]

        own = np.repeat(fold == DELETED, lengths)
        token, pair = token[own], pair[own]
        context = _before(token, np.append(0, np.cumsum(lengths[fold == DELETED])), start)
        of_word_kept, of_pair_kept = of_word - of_word_deleted, of_pair - of_pair_deleted
        levels = pd.DataFrame({"bucket": _bucket(of_word[context]), "after": _level(of_pair_kept[pair] / np.maximum(of_word_kept[context], 1)),
                               "word": _level(of_word_kept[token] / max(total - total_deleted, 1))}).value_counts().reset_index(name="n")
        return pa.Table.from_pylist([{
            **layout.select(["doc_ids", "folds", "lengths"]).to_pylist()[0], "word_counts": _packed(word), "pair_counts": _packed(after), "train_tokens": total,
            "vocabulary": vocabulary, "train_texts": int(of_word[start]), "levels": levels.to_dict("records")}], schema=_COUNTED)

    dealt = texts.mapInArrow(deal, f"portion string, part int, keys binary, n binary, deleted binary, {_LAYOUT}")
    added = dealt.repartition(parts, "part").groupBy("part").applyInArrow(add_up, f"portion string, part int, keys binary, n binary, deleted binary, {_LAYOUT}, totals array<long>")
    return stored(added.repartition(pair_parts, "portion").groupBy("portion").applyInArrow(look_up, (
        "doc_ids array<long>, folds array<int>, lengths array<long>, word_counts binary, pair_counts binary, train_tokens long, vocabulary long, "
        "train_texts long, levels array<struct<bucket: int, after: int, word: int, n: long>>")), "training-counts")


_LONGS = pa.list_(pa.int64())
_DEALT = pa.schema([("portion", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("n", pa.binary()), ("deleted", pa.binary()),
                    ("doc_ids", _LONGS), ("folds", pa.list_(pa.int32())), ("lengths", _LONGS), ("tally", pa.binary()), ("tokens", pa.binary())])
_COUNTED = pa.schema([("doc_ids", _LONGS), ("folds", pa.list_(pa.int32())), ("lengths", _LONGS), ("word_counts", pa.binary()), ("pair_counts", pa.binary()),
                      ("train_tokens", pa.int64()), ("vocabulary", pa.int64()), ("train_texts", pa.int64()),
                      ("levels", pa.list_(pa.struct([("bucket", pa.int32()), ("after", pa.int32()), ("word", pa.int32()), ("n", pa.int64())])))])


def learn_weights(counted: DataFrame) -> np.ndarray:
    """Weights of the three estimates for each bucket, by expectation-maximisation on the deleted texts."""
    seen = counted.select("vocabulary", F.inline("levels")).groupBy("vocabulary", "bucket", "after", "word").agg(
        F.sum("n").alias("n")).toPandas().sort_values(["bucket", "after", "word"])
    weights = np.tile([0.3, 0.6, 0.1], (66, 1))
    weights[0] = [0, 0.9, 0.1]
    for bucket, rows in seen.groupby("bucket"):
        p = np.stack([*(np.where(rows[k] > -9999, 2.0 ** (rows[k] / 8), 0) for k in ("after", "word")), 1 / (rows["vocabulary"] + 1)], axis=1)
        for _ in range(100):
            share = p * weights[bucket]
            share *= (rows["n"] / share.sum(axis=1)).to_numpy()[:, None]
            weights[bucket] = share.sum(axis=0) / share.sum()
        weights[bucket] = 0.999 * weights[bucket] + [0, 0, 0.001]  # a word never seen stays possible
    return weights


def score_texts(docs: DataFrame, fold: Column, broadcast_words: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fold``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (with add-one word frequencies alone) and
    ``score``, both log10 probabilities of the text.

    ``fold`` is TRAIN, DELETED (training texts that also fit the weights) or TEST. Null texts are empty
    and consist of their end. Repeated rows count as often as they occur and get equal scores. Without
    training texts every word is unknown. An empty table gives no rows; other columns are ignored.
    ``broadcast_words`` has no effect any more, as no words are broadcast; it is kept for callers that set it.
    """
    counted = count_in_training(docs.select(F.col(id_col).cast("long").alias("doc_id"), fold.cast("int").alias("fold"), F.col(text_col).alias("text")))
    weights = learn_weights(counted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in (batch.slice(k, 1) for batch in batches for k in range(len(batch))):
            word, after = (_unpacked(portion[name], np.int64)[0] for name in ("word_counts", "pair_counts"))
            total, vocabulary, texts = (portion[name][0].as_py() for name in ("train_tokens", "vocabulary", "train_texts"))
            lengths = portion["lengths"].flatten()
            starts = np.append(0, np.cumsum(lengths))
            context = _before(word, starts, texts)
            bucket = _bucket(context)
            p = weights[bucket, 0] * after / np.maximum(context, 1) + weights[bucket, 1] * word / max(total, 1) + weights[bucket, 2] / (vocabulary + 1)
            of_text = lambda values: pa.array(np.add.reduceat(values, starts[:-1]))
            yield pa.RecordBatch.from_arrays([
                portion["doc_ids"].flatten(), portion["folds"].flatten(), lengths, of_text((word > 0).astype(np.int64)), pa.array(np.full(len(lengths), total, np.int64)),
                of_text(np.log10((word + 1) / (total + vocabulary + 1))), of_text(np.log10(p))], ["doc_id", "fold", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.drop("levels").mapInArrow(score, "doc_id long, fold int, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out from training."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    fold = F.when(remainder == 2, TEST).when(remainder == 3, DELETED).otherwise(TRAIN)
    return score_texts(table(spark, tables, "documents"), fold).select(
        "doc_id", (F.col("fold") == TEST).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
