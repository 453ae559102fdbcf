"""The Merkle manifest against a tree built in plain Python, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size long, path string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def climb(nodes):
    """The last node, and for each first node the hashes beside its way up."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            way += nodes[i ^ 1:(i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def plain(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    climbed = [climb([leaf(r) for r in part]) for part in parts]
    root, tops = climb([subroot for subroot, _ in climbed])
    return sorted(((r[0], leaf(r), subroot, root, h(*way, *top)) for part, (subroot, ways), top in zip(parts, climbed, tops)
                   for r, way in zip(part, ways)), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    langs = [None, "", "-", "de", "en", "ñ", "zz"]
    made = [(i, f"text {i} é" * rng.randrange(4), langs[3 + (i % 5 == 0) * rng.randrange(4)], rng.choice(["web", None]), rng.randrange(99), 1, "x") for i in range(90)]
    return made + [(900, None, None, None, None, 1, "x"), (901, "", "", "", 0, 1, "x"), (902, "a", "-", "b", 1, 1, "x"), (None, "a", "de", "b", 1, 1, "x"),
                   (7, "again", "de", "b", 1, 1, "x"), (7, "again", "de", "b", 1, 1, "x")]


@pytest.mark.parametrize("digits", [1, 2, 10])
def test_equals_a_plain_tree(spark, rows, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), manifest.FIELDS)
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path")), manifest.folded(F.col("leaf"), F.col("path")).alias("folded"))
    got = [tuple(r) for r in got.collect()]
    assert sorted((r[:5] for r in got), key=str) == plain(rows)
    assert all(r[5] == r[3] for r in got)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_rows(spark, rows, n):
    found = manifest.merkle_manifest(spark.createDataFrame(rows[:n], SCHEMA), manifest.FIELDS)
    assert sorted((tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path"))).collect()), key=str) == (
        plain(rows[:n]) if n else [])


def test_changed_rows_are_found(spark, rows, tmp_path):
    docs = [r for r in rows if r[0] is not None]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    import zlib
    found = {(r["doc_id"], r["leaf"]): r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    for row in docs:
        changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
        got = found[row[0], leaf(row)]
        assert got["verified"] is not changed and (got["folded_root"] == got["root"]) is not changed
