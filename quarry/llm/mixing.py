"""Mixing sources to target weights with soft domain membership.

A classifier fitted on a labelled table gives every document a probability of each domain. Each
document then gets a rate, how often it enters the mixture, so that the expected tokens of every domain
reach their target. The rates are the nonnegative least-squares solution nearest to equal rates, found
by projected gradient steps: Spark sums the domains' tokens under the current rates, and the driver
only handles one number per domain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.classify import Model, distinct_words, fit, labelled_sample, shares, with_scores
from quarry.llm.words import word_hashes
from quarry.session import stored
from quarry.tables import table

LABELLED_MOST = 8_000
STEPS, TOLERANCE = 40, 1e-4
TARGETS = {"prose": 0.9, "junk": 0.07, "abuse": 0.03}
SIZE = 1.2


def _memberships(models: Sequence[Model], texts: pa.Array) -> np.ndarray:
    """Tokens of each text, then its probability of every domain; these sum to one."""
    dense, (words, text) = shares(texts), distinct_words(texts, np.unique(np.concatenate([m.words for m in models])))
    p = np.stack([m.probability(dense, words, text) for m in models], axis=1)
    return np.hstack([np.diff(word_hashes(texts)[1])[:, None] + 1.0, p / p.sum(axis=1, keepdims=True)])


def _rate(steps: Sequence[Sequence[float]], domains: Sequence[str]) -> Column:
    """A document's rate after ``steps``: from 1, each moves it by its memberships and cuts it off at ``least``."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

    def moved(now: Column, step: Column) -> Column:
        return F.greatest(F.col("least"), now - sum((step[k] * F.col(f"p_{d}") for k, d in enumerate(domains)), F.lit(0.0)))

    return F.aggregate(moves, rate, moved)


def fit_rates(members: DataFrame, targets: Mapping[str, float], size: float = 1.0) -> list[list[float]]:
    """Steps that lead to the rates; ``members`` has ``tokens``, ``p_`` and the name of each domain, and the ``least`` rate.
    The mixture's expected tokens are ``size`` times those of ``members``, divided like ``targets``."""
    domains = list(targets)
    total = members.agg(F.sum("tokens")).first()[0]
    if not total:
        return []
    goal = np.array([targets[d] for d in domains]) / sum(targets.values()) * total * size
    steps: list[list[float]] = []
    last = np.inf
    for _ in range(STEPS):
        rated = members.withColumn("rate", _rate(steps, domains))
        miss = np.array(rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col(f"p_{d}")) for d in domains]).first()) - goal
        if np.abs(miss).max() <= TOLERANCE * goal.sum():
            break
        if np.abs(miss).max() > last:  # the last step went too far
            steps[-1] = [x / 2 for x in steps[-1]]
            continue
        last = np.abs(miss).max()
        # The gradient is scaled by the curvature over the documents that it can move: not those it presses against their least rate.
        slope = sum((F.lit(float(m)) * F.col(f"p_{d}") for m, d in zip(miss, domains, strict=True)), F.lit(0.0))
        pairs = [F.sum(F.col("tokens") * F.col(f"p_{a}") * F.col(f"p_{b}")) for a in domains for b in domains]
        curvature = rated.where((F.col("rate") > F.col("least")) | (slope < 0)).agg(*pairs).first()
        if curvature[0] is None:
            break
        steps.append((np.linalg.pinv(np.array(curvature).reshape(len(domains), -1), rcond=1e-9) @ miss).tolist())
    return steps


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, size: float = SIZE,
                 most_labelled: int = LABELLED_MOST, keep: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``tokens`` (words and one end), the probability ``p_`` of
    each domain, ``rate`` and ``copies``, how often the row enters the mixture.

    ``labels`` has a 0 or 1 for each domain by document id; at most ``most_labelled`` rows are used.
    ``copies`` is the rate rounded up or down by a draw fixed by the id, so the mixture is the same in
    every run. Null texts are empty. Repeated rows get the same rate. If the targets can't be reached,
    the rates come as near as the steps take them. With ``keep``, the name of a domain, the mixture is made
    large enough to hold all its tokens, and 1 is the least rate of each document that is most likely of that
    domain, so all of them stay and the others' rates make up for it. An empty table gives no rows; other columns are ignored.
    """
    domains = list(targets)
    sample = labelled_sample(docs, labels, domains, most_labelled, id_col, text_col)
    models = [fit(sample.dense, sample.words, sample.text, sample.labels[d].to_numpy()) for d in domains]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = with_scores(texts, lambda texts: _memberships(models, texts), ["tokens", *[f"p_{d}" for d in domains]])
    members = stored(scored.drop("text"), "memberships")
    kept = F.col(f"p_{keep}") == F.array_max(F.array(*[f"p_{d}" for d in domains])) if keep else F.lit(False)
    members = members.withColumn("least", kept.cast("double"))
    if keep:
        total, own = members.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col(f"p_{keep}"))).first()
        size = max(size, own / total * sum(targets.values()) / targets[keep]) if total else size
    draw = F.pmod(F.xxhash64(F.lit("mixing"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (members.withColumn("rate", _rate(fit_rates(members, targets, size), domains))
            .withColumn("copies", F.floor(F.col("rate") + draw).cast("int")).drop("least"))


def domain_labels(labels: DataFrame) -> DataFrame:
    """Domains of the labelled documents: abusive ones, and clean ones of high (prose) or low quality (junk)."""
    clean = 1 - F.col("toxic")
    return labels.select("doc_id", (clean * F.col("quality")).alias("prose"), (clean * (1 - F.col("quality"))).alias("junk"), F.col("toxic").alias("abuse"))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Rates that give all documents' domains their target shares of the tokens."""
    docs = table(spark, tables, "documents")
    return mixing_rates(docs, domain_labels(table(spark, tables, "labels")))
