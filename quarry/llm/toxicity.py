"""Toxicity by a classifier chain: one linear model per category, each fed with the categories before it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.classify import Model, Sample, distinct_words, fit, labelled_sample, shares, with_scores
from quarry.tables import table

LABELLED_MOST = 8_000
FOLDS = 3


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))[:, None] / 4


def fit_chain(sample: Sample, categories: Sequence[str], folds: int = FOLDS) -> list[Model]:
    """A model for each category. Those after the first also see the earlier categories'
    probabilities, in training as predicted by models that didn't see the row."""
    fold = np.arange(len(sample.labels)) % folds
    models = []
    for category in categories:
        label = sample.labels[category].to_numpy()
        unseen = np.full(len(label), 0.5)
        for k in range(folds):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = fit(*sample.rows(fold != k), label[fold != k]).probability(*sample.rows(fold == k))
        models.append(fit(sample.dense, sample.words, sample.text, label))
        sample = Sample(np.hstack([sample.dense, _logit(unseen)]), sample.words, sample.text, sample.labels)
    return models


def chain_probabilities(models: Sequence[Model], texts: pa.Array) -> np.ndarray:
    """A row for each text with its probability of every category."""
    dense, (words, text) = shares(texts), distinct_words(texts, np.unique(np.concatenate([m.words for m in models])))
    found = []
    for model in models:
        found.append(model.probability(dense, words, text))
        dense = np.hstack([dense, _logit(found[-1])])
    return np.stack(found, axis=1)


def with_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED_MOST, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``p_junk`` and ``p_toxic``, the probabilities of both categories.

    ``labels`` holds ``quality`` and ``toxic`` (0 or 1) by document id; at most ``most_labelled`` of them
    are used. The chain predicts first whether a text is junk (of low quality), then whether it is toxic.
    Null texts count as empty. Every row of ``docs`` is scored by itself, repeated ones alike; without
    usable labels all probabilities are 0.5. Columns of these two names are replaced.
    """
    sample = labelled_sample(docs, labels.withColumn("junk", 1 - F.col("quality")), ["junk", "toxic"], most_labelled, id_col, text_col)
    models = fit_chain(sample, ["junk", "toxic"])
    return with_scores(docs, lambda texts: chain_probabilities(models, texts), ["p_junk", "p_toxic"], text_col)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their probabilities of being junk and toxic; those above a half are ``toxic``."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, table(spark, tables, "labels"))
    return scored.select("doc_id", "p_junk", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))
