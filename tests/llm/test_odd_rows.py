"""Every corpus operator on odd rows: null and repeated ids, repeated rows, empty texts, clashing column names.

All texts are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (components, exact_dedup, fingerprints, language_model, mixing, near_duplicates, packing, passages,
                        personal_data, sharding, toxicity)

# Extra columns are named like columns that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, digest string, name long, key string, n int, bucket string, region long, size string, "
          "shard string, start string, tokens string, copies string, text_hash string, fold string, run int, copy int")


def _words(rng, n):
    return " ".join(rng.choice("red blue green tree house river stone cloud".split()) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    long = _words(rng, 60)
    return [(1, long), (1, long), (1, _words(rng, 40)), (2, long.replace(" ", "\n", 1)), (3, long + " more"), (4, None), (4, None), (5, ""),
            (None, long), (None, "alone"), (None, None), (6, " \t"), (7, _words(rng, 30)), (8, "word"), (8, "word"), (9, "  word ")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "d", 5, "k", 6, *["z"] * 1, 7, *["z"] * 7, 8, 9) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(1, 9)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, near_duplicates.near_duplicates, sharding.shard_documents, fingerprints.fingerprint_sensitivity,
    personal_data.personal_data, lambda docs: language_model.score_texts(docs, F.when(F.col("doc_id") == 7, language_model.TEST).otherwise(language_model.TRAIN))],
    ids=["exact", "near", "shards", "fingerprints", "personal", "scores"])
def test_one_row_for_each(operator, docs, texts):
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in operator(docs).collect())
    assert got == sorted((i is None, i or 0) for i, _ in texts)


def test_classifiers_give_one_row_for_each(docs, labels, texts):
    assert toxicity.with_toxicity(docs, labels).count() == len(texts)
    assert mixing.mixing_rates(docs, mixing.domain_labels(labels), {"prose": 0.5, "junk": 0.5}).count() == len(texts)


def test_packing_keeps_every_row(docs, texts):
    pieces = packing.pack_documents(docs, window=64)
    assert pieces.where("start = 0").count() == len(texts)


def test_passages_of_odd_rows(docs):
    found = {(r["doc_id"], r["other_id"]) for r in passages.repeated_passages(docs).collect()}
    assert {(2, 1), (3, 1)} <= found and all(a > b for a, b in found)


def test_a_text_is_not_lost_with_a_copy_that_shares_its_id(spark):
    rng = random.Random(3)
    long = _words(rng, 80)
    rows = [(1, long), (2, long), (2, "a text of its own"), (3, long + " more"), (3, "another text of its own"), (4, "twice"), (4, "twice"), (4, "twice ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([long, long + " more", "a text of its own", "another text of its own", "twice", "twice "])
    kept = corpus_pipeline.drop_near_copies(spark, kept, "")
    assert {r["text"] for r in kept.collect()} == {long, "a text of its own", "another text of its own", "twice", "twice "}


def test_large_regions_are_joined_in_blocks(spark, monkeypatch):
    """A family of near copies in a chain: each text is near the next ones only, and no region is joined whole."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    rng = random.Random(4)
    words = _words(rng, 400).split()
    docs = spark.createDataFrame([(100 - i, " ".join(words[3 * i:3 * i + 100])) for i in range(14)] + [(500, _words(rng, 100))], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {**{100 - i: 87 for i in range(14)}, 500: 500}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(0, 70)] + [(200, i) for i in range(100, 140)] + [(300 + i, 300 + (i + 1) % 9) for i in range(9)] + [(400, 400)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links] * 2
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(71)}, **{i: 100 for i in [*range(100, 140), 200]}, **{i: 300 for i in range(300, 309)}}


def test_boosted_candidates_add_spans(spark):
    """Numbers that lack the country code's plus sign are added where nearly all of their kind have it."""
    rows = [(i, f"call tel +1 (017) 555-{1000 + i} today") for i in range(60)] + [(60, "call tel 1 (017) 555-2000 today")] + [(i, "order 12345678 of 2020") for i in range(61, 71)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(found[i]["base"]) == 1 and found[i]["spans"] == found[i]["base"] for i in range(60))
    assert found[60]["base"] == [] and [(s["start"], s["end"]) for s in found[60]["spans"]] == [(9, 25)]
    assert all(found[i]["spans"] == [] for i in range(61, 71))


def test_edit_distance_and_chains_equal_plain_versions():
    rng = random.Random(8)
    for _ in range(200):
        a, b = (bytes(rng.choice(b"abc") for _ in range(rng.randrange(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert passages.edit_distance(a, b) == row[-1]
        runs = sorted((s := rng.randrange(60), s + (n := rng.randint(1, 9)), o := rng.randrange(60), o + n) for _ in range(rng.randint(1, 8)))
        best = []
        for i, (start, end, other, _) in enumerate(runs):
            before = [best[j] - passages.SKIP_COST * (start - runs[j][1] + other - runs[j][3]) for j in range(i) if runs[j][1] <= start and runs[j][3] <= other]
            best.append(end - start + max([0, *before]))
        chain = passages.best_chains(runs)[0]
        score = sum(runs[i][1] - runs[i][0] for i in chain) - passages.SKIP_COST * sum(
            runs[j][0] - runs[i][1] + runs[j][2] - runs[i][3] for i, j in zip(chain, chain[1:]))
        assert abs(score - max(best)) < 1e-9
