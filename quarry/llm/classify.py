"""Linear text classifiers: features of Arrow text columns, and logistic regression on a labelled sample."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.words import LOWER, slices, span_hashes, utf8, word_spans

PREFIXES = (5, 7)

# Byte values between words of letters and digits; bytes from 0x80 belong to letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Kinds of characters whose shares are features, by byte value; 0 is any other.
_SHARES = (str.isupper, str.isdigit, str.isspace, lambda c: c in ".,;:'\"()-", lambda c: c.isprintable() and not c.isalnum())
_KIND = np.array([next((k for k, test in enumerate(_SHARES, 1) if b < 128 and test(chr(b))), 0) for b in range(256)], np.uint8)


def distinct_words(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text and their beginnings of PREFIXES bytes, which catch inflected and
    compound forms: hashes, and the text each belongs to. With ``known``, sorted hashes, only those."""
    data, starts, ends, cuts = word_spans(texts, _BETWEEN)
    number = np.repeat(np.arange(len(texts)), np.diff(cuts))
    words, text = [], []
    for size in (None, *PREFIXES):
        longer = slice(None) if size is None else ends - starts > size
        found = span_hashes(data, starts[longer], ends[longer] if size is None else starts[longer] + size, LOWER) + np.uint64(size or 0)
        own = number[longer]
        if known is not None:
            has = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found if len(known) else np.zeros(len(found), bool)
            found, own = found[has], own[has]
        words.append(found)
        text.append(own)
    words, text = np.concatenate(words), np.concatenate(text)
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[:len(words)]
    return words[new], text[new]


def shares(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of capitals, digits, white space, punctuation and other symbols in each text's bytes."""
    data, cuts = utf8(texts)
    kinds = _KIND[data]
    counts = [[np.count_nonzero(kinds[a:b] == k) for k in range(1, len(_SHARES) + 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.sqrt(np.array(counts, float).reshape(len(texts), len(_SHARES)) / np.maximum(np.diff(cuts), 1)[:, None])


@dataclass
class Model:
    """Weights of a constant, the shares, further inputs if any, and the presence of chosen words or beginnings."""

    words: np.ndarray
    weights: np.ndarray

    def probability(self, dense: np.ndarray, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        known = self.words[np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)] == words if len(self.words) else np.zeros(len(words), bool)
        n = dense.shape[1] + 1
        score = self.weights[0] + dense @ self.weights[1:n]
        score += np.bincount(text[known], self.weights[n:][np.searchsorted(self.words, words[known])], minlength=len(dense))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(dense: np.ndarray, words: np.ndarray, text: np.ndarray, label: np.ndarray, most_words: int = 256, penalty: float = 1.0) -> Model:
    """Logistic regression with a squared penalty, by Newton's method, on the ``most_words`` words whose
    presence differs most between the classes."""
    label = label.astype(float)
    vocabulary, which = np.unique(words, return_inverse=True)
    inside, all_of = np.bincount(which, label[text], minlength=len(vocabulary)), np.bincount(which, minlength=len(vocabulary))
    expected = all_of * label.mean() if len(label) else all_of
    surprise = np.abs(inside - expected) / np.sqrt(expected + 1)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:most_words])
    chosen = chosen[all_of[chosen] >= 3]
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(label), 1 + dense.shape[1] + len(chosen)))
    x[:, 0], x[:, 1:1 + dense.shape[1]] = 1, dense
    used = place[which] >= 0
    x[text[used], 1 + dense.shape[1] + place[which[used]]] = 1
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (label - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Model(vocabulary[chosen], weights)


@dataclass
class Sample:
    """Features and labels of a labelled sample; ``words`` are those of text ``text``."""

    dense: np.ndarray
    words: np.ndarray
    text: np.ndarray
    labels: pd.DataFrame

    def rows(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dense features, words and texts (numbered anew) of the marked rows."""
        own = mask[self.text]
        return self.dense[mask], self.words[own], (np.cumsum(mask) - 1)[self.text[own]]


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: Sequence[str], most: int, id_col: str = "doc_id", text_col: str = "text") -> Sample:
    """Features of at most ``most`` labelled documents, taken in the order of a hash of their ids.
    Labels with a null in ``columns`` are left out, and of equal texts one is used."""
    chosen = labels.select(F.col(id_col).cast("long").alias("label_id"), *[F.col(c).cast("int").alias(c) for c in columns]).dropna()
    chosen = chosen.orderBy(F.xxhash64("label_id"), "label_id", *columns).limit(most)
    texts = docs.select(F.col(id_col).cast("long").alias("label_id"), F.col(text_col).alias("text"))
    joined = texts.join(F.broadcast(chosen), "label_id").select("text", *columns)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                part = batch.slice(a, b - a)
                words, text = distinct_words(part.column(0))
                cuts = np.searchsorted(text, np.arange(len(part) + 1))
                own = [words[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array(shares(part.column(0)).tolist(), pa.list_(pa.float64())),
                                                  *part.columns[1:]], ["words", "shares", *columns])

    kinds = ", ".join(f"`{c}` int" for c in columns)
    found = joined.mapInArrow(describe, f"words binary, shares array<double>, {kinds}").toPandas()
    found = found.sort_values(["words", *columns]).drop_duplicates("words").reset_index(drop=True)
    own = [np.frombuffer(w, np.uint64) for w in found["words"]]
    return Sample(np.array(found["shares"].tolist()).reshape(len(found), len(_SHARES)), np.concatenate([*own, np.zeros(0, np.uint64)]),
                  np.repeat(np.arange(len(own)), [len(w) for w in own]).astype(np.int64), found[list(columns)])


def with_scores(docs: DataFrame, score, names: Sequence[str], text_col: str = "text") -> DataFrame:
    """``docs`` with one more double column for each of ``names``, in place of columns called so.

    ``score`` takes an Arrow array of texts and returns a matrix with a column for each name."""
    docs = docs.drop(*names)
    at = docs.columns.index(text_col)
    schema = StructType([*docs.schema, *(StructField(name, DoubleType()) for name in names)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at)):
                part = batch.slice(a, b - a)
                scores = score(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(s) for s in scores.T)], [*part.schema.names, *names])

    return docs.mapInArrow(add, schema)
