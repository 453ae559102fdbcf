"""Corpus operators against brute force on small made-up texts, with null, empty, long and repeated rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (exact_dedup, fingerprints, language_model, mixing, near_duplicates, packing, passages, personal_data,
                        sharding, tokens, toxicity, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_rows():
    """Texts of random words: plain ones, copies with other spacing, near copies, a shared passage and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [" ".join(text(rng.randint(3, 200))) for _ in range(40)]
    texts += [t.replace(" ", "\n\t ", 5) for t in texts[:6]] + texts[6:9] * 3
    for base in (text(120), text(60)):
        for _ in range(8):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    passage = text(70)
    texts += [" ".join(text(90) + passage + text(30)) for _ in range(4)]
    texts += [None, "", " ", "\n", "One", "one two three", " ".join(text(9000))]
    return [(i * 3, t, None, "s", None, None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], i % 2, None if i == 3 else int(i % 5 == 0)) for i, r in enumerate(rows)], "doc_id long, quality int, toxic int")


def test_word_hashes_follow_the_words():
    texts = ["Ab ab\x0bé\x1cx", None, " ", "a", "b", "x" * 300_000 + " Ab"]
    hashes, cuts = words.word_hashes(pa.array(texts))
    flat = [w for t in texts for w in words_of(t)]
    assert np.diff(cuts).tolist() == [len(words_of(t)) for t in texts]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_tokens_equal_whole_texts(rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r[1] or "" for r in rows] + ["a b  c\n\nd\ne \n f\t\tg", "x    y\n  q 　r", "it's 12 3.4 \r\n x\x1c y\x85 z "]
    ids, cuts = tokens.Encoder(tokens.vocabulary_path()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_exact_duplicates(docs, rows):
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for i, text in normal.items():
        group = [j for j, other in normal.items() if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(group), len(group), min(group) == i)
        assert bytes(got[i]["digest"]) == hashlib.sha256(text.encode()).digest()


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs)
    assert got.count() == 5 and got.where("kept").count() == 2


def test_near_duplicates(docs, rows):
    def shingles(text):
        w = words_of(text)
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_shards(docs, rows):
    got = sharding.shard_documents(docs, 4).collect()
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    texts = {r[0]: r[1] or "" for r in rows}
    assert len({(texts[r["doc_id"]], r["shard"]) for r in got}) == len(set(texts.values()))
    for shard in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))


def test_smallest_capacity_and_cuts():
    rng = random.Random(3)
    for _ in range(50):
        sizes, shards = [rng.randint(1, 30) for _ in range(rng.randint(1, 12))], rng.randint(1, 5)
        ends = np.cumsum(sizes).tolist()
        best = {0: 0}
        for k in range(shards):
            best = {j: min(max(v, sum(sizes[i:j])) for i, v in best.items() if i <= j) for j in range(len(sizes) + 1)}
        capacity = sharding.smallest_capacity(ends, shards)
        assert capacity == best[len(sizes)]
        cuts = [0, *sharding.even_cuts(ends, capacity, shards)]
        assert cuts[-1] == len(sizes) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) <= capacity


@pytest.mark.parametrize("hot", [0, 1 / 20, 1 / 3])
def test_cuts_with_a_large_group_collect_few_blocks(spark, monkeypatch, hot):
    """The capacity is the smallest for the groups themselves, though the driver sees only a part of them."""
    monkeypatch.setattr(sharding, "FIRST_BITS", 9)
    rng, seen, blocks = random.Random(9), [], sharding._blocks
    monkeypatch.setattr(sharding, "_blocks", lambda *a: seen.append(blocks(*a)) or seen[-1])
    sizes = {rng.randrange(-2**63, 2**63): rng.randint(1, 2000) for _ in range(60_000)}
    sizes[rng.randrange(-2**63, 2**63)] = int(sum(sizes.values()) * hot / (1 - hot)) + 1
    firsts, capacity = sharding.minimax_cuts(spark.createDataFrame(list(sizes.items()), "key long, bytes long").cache(), 16)
    keys = sorted(sizes)
    assert capacity == sharding.smallest_capacity(np.cumsum([sizes[k] for k in keys]).tolist(), 16)
    shards = np.bincount(np.searchsorted(firsts, keys, "right"), [sizes[k] for k in keys])
    assert shards.max() <= capacity and sum(map(len, seen)) < 20_000


def test_packing_round_trip(docs, rows):
    got = packing.pack_documents(docs, window=256).collect()
    encode = tokens.Encoder(tokens.vocabulary_path()).encode_part
    ids = {r[0]: np.array([*encode(r[1] or ""), 0], "<u4") for r in rows}
    for i, own in ids.items():
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r["length"] for r in pieces) == len(own) == pieces[0]["doc_tokens"]
        assert all(r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]]) for r in pieces)
    windows = {}
    for r in got:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in windows.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 256


def test_packing_uses_short_contexts_where_they_are_full():
    """Made-up counts of pieces: every plan holds all pieces, and none pads more than packing longest first into long windows."""
    rng = random.Random(12)
    short = 0
    for _ in range(30):
        counts = {rng.choice([rng.randint(1, 64), rng.randint(1, 32)]): rng.randint(1, 40) for _ in range(rng.randint(1, 20))}
        plan, held = packing.plan_windows(counts, [64, 32, 16]), Counter()
        for times, lengths, context in plan:
            assert sum(lengths) == context or (context == 64 and sum(lengths) < 64)
            held.update({n: times * k for n, k in Counter(lengths).items()})
            short += times * (context < 64)
        assert held == counts
        left, plain = sorted(Counter(counts).elements(), reverse=True), 0
        while left:
            gap = 64
            for n in list(left):
                if n <= gap:
                    left.remove(n)
                    gap -= n
            plain += gap
        assert sum(t * (c - sum(lengths)) for t, lengths, c in plan) <= plain
    assert short > 20


def test_steps_cost_about_the_same(spark):
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, " ".join(["word"] * rng.choice([3, 15, 31, 40, 63]))) for i in range(1500)], "doc_id long, text string")
    got = packing.pack_documents(docs, window=64, step_windows=32)
    sizes = got.select("step", "sequence_id", "context").distinct().groupBy("step").agg(F.sum("context").alias("n")).collect()
    assert len(sizes) > 5 and max(r["n"] for r in sizes) - min(r["n"] for r in sizes) <= 4 * 64


def test_fingerprints_estimate_similarity(docs, rows):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_sensitivity(docs).collect()}
    texts, errors = [(r[0], r[1] or "") for r in rows], []
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
        a, b = Counter(words_of(text)), Counter(words_of(edited))
        errors.append(got[i]["near_edited"] - (sum((a & b).values()) / sum((a | b).values()) if a | b else 1))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_language_model_base_and_gain(docs, rows):
    fold = F.when(F.col("doc_id") % 7 == 0, language_model.TEST).when(F.col("doc_id") % 7 == 1, language_model.DELETED).otherwise(language_model.TRAIN)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, fold, broadcast_words=50).collect()}
    count = Counter(w for r in rows if r[0] % 7 for w in [*words_of(r[1]), None])
    n, v = sum(count.values()), len(count)
    for r in rows:
        own = [*words_of(r[1]), None]
        assert (got[r[0]]["n_tokens"], got[r[0]]["n_known"], got[r[0]]["train_tokens"]) == (len(own), sum(w in count for w in own), n)
        assert math.isclose(got[r[0]]["base_score"], sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    held_out = [r[0] for r in rows if r[0] % 7 == 0 and r[1]]
    assert sum(got[i]["score"] for i in held_out) > sum(got[i]["base_score"] for i in held_out)
    plain = plain_scores(rows)
    whole = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, fold).collect()}
    for i in plain:  # the words that every task holds don't change the scores
        assert math.isclose(got[i]["score"], plain[i], rel_tol=1e-6) and math.isclose(whole[i], plain[i], rel_tol=1e-6)


def plain_scores(rows):
    """Deleted interpolation with dictionaries: the same estimates, buckets and expectation-maximisation."""
    texts = {r[0]: [*words_of(r[1]), "</s>"] for r in rows}
    pairs = lambda *folds: [(a, b) for i, own in texts.items() if i % 7 in folds for a, b in zip(["<s>", *own], own)]
    seen, kept = pairs(*range(1, 7)), pairs(*range(2, 7))
    after, after_kept = Counter(seen), Counter(kept)
    word, word_kept = Counter(b for _, b in seen), Counter(b for _, b in kept)
    first = {"<s>": sum(i % 7 != 0 for i in texts)}, {"<s>": sum(i % 7 > 1 for i in texts)}
    context, context_kept = {**word, **first[0]}, {**word_kept, **first[1]}
    bucket = lambda a: int(math.log2(context[a] + 1)) + 1 if a in context else 0
    rounded = lambda p: 2.0 ** (round(8 * math.log2(p)) / 8) if p else 0.0
    deleted = [(bucket(a), rounded(after_kept[a, b] / max(context_kept.get(a, 0), 1)), rounded(word_kept[b] / len(kept)), 1 / (len(word) + 1)) for a, b in pairs(1)]
    weights = {}
    for k in range(66):
        p = np.array([d[1:] for d in deleted if d[0] == k])
        w = np.array([0.3, 0.6, 0.1] if k else [0, 0.9, 0.1])
        for _ in range(100 if len(p) else 0):
            w = (p * w / (p * w).sum(axis=1, keepdims=True)).mean(axis=0)
        weights[k] = 0.999 * w + [0, 0, 0.001] if len(p) else w
    p = lambda a, b: weights[bucket(a)] @ [after[a, b] / max(context.get(a, 0), 1), word[b] / len(seen), 1 / (len(word) + 1)]
    return {i: sum(math.log10(p(a, b)) for a, b in zip(["<s>", *own], own)) for i, own in texts.items()}


def test_personal_data(spark):
    # Made-up contact details; the card number is a published test number.
    texts = ["é mail Jo.X+1@a-b.example.org, ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "tel +1 (017) 555-7713.", None, "", "1" * 3000, "a@b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["base"]] for r in personal_data.personal_data(docs).collect()}
    assert found == {0: [("email", "Jo.X+1@a-b.example.org"), ("ip", "10.0.0.255")], 1: [("card", "4111 1111 1111 1111")],
                     2: [("phone", "+1 (017) 555-7713")], 3: [], 4: [], 5: [], 6: []}


def test_repeated_passages(docs, rows):
    found = passages.repeated_passages(docs).collect()
    shared = [r[0] for r in rows if r[1] and len(words_of(r[1])) == 190]
    for i in shared[1:]:
        assert any(r["doc_id"] == i and r["other_id"] == shared[0] and r["start"] <= 90 and r["start"] + r["words"] >= 160 for r in found)
    texts = {r[0]: words_of(r[1]) for r in rows}
    for r in found:
        assert r["doc_id"] > r["other_id"] and r["start"] + r["words"] <= len(texts[r["doc_id"]])


def test_toxicity_finds_held_out_texts(spark):
    # Made-up texts; "grumblefig" stands for abuse, and a tenth of the labels is wrong.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("red blue green tree house river stone".split()) for _ in range(30)) + " grumblefig" * (i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int((i % 4 == 0) != (i % 10 == 7))) for i in range(300)], "doc_id long, quality int, toxic int")
    got = toxicity.with_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("doc_id >= 300").collect()
    assert np.mean([(r["p_toxic"] > 0.5) == (r["doc_id"] % 4 == 0) for r in got]) > 0.98


def test_rates_reach_targets(docs, labels):
    got = mixing.mixing_rates(docs, mixing.domain_labels(labels), {"prose": 0.6, "junk": 0.4}).toPandas()
    tokens_by_domain = [(got["tokens"] * got["rate"] * got[f"p_{d}"]).sum() for d in ("prose", "junk")]
    assert (got["rate"] >= 0).all() and abs(tokens_by_domain[0] / sum(tokens_by_domain) - 0.6) < 0.01


@pytest.mark.parametrize("every", [50, 6])
def test_mixing_keeps_all_prose(spark, scratch, every):
    """With less junk than its target and with more, every clean document stays. Made-up texts; "zzjunk" stands for junk."""
    rng = random.Random(every)
    rows = [(i, " ".join(rng.choice("red blue green tree house river stone".split()) for _ in range(30)) + " zzjunk" * (i % every == 0)) for i in range(600)]
    spark.createDataFrame([(i, int(i % every != 0), 0) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert {i for i, _ in rows if i % every} <= {r["doc_id"] for r in kept.collect()}


@pytest.mark.parametrize("every", [50, 6])
def test_targets_hold_with_all_prose_kept(spark, every):
    """Made-up texts, "zzjunk" stands for junk, and a tenth of the labels is wrong."""
    rng = random.Random(every)
    rows = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(30)) + " zzjunk" * (i % every == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int((i % every != 0) != (i % 10 == 3))) for i in range(900)], "doc_id long, prose int").selectExpr("*", "1 - prose as junk")
    got = mixing.mixing_rates(spark.createDataFrame(rows, "doc_id long, text string"), labels, {"prose": 0.8, "junk": 0.2}, size=1.0, keep="prose").toPandas()
    tokens = [(got["tokens"] * got["rate"] * got[f"p_{d}"]).sum() for d in ("prose", "junk")]
    assert abs(tokens[0] / sum(tokens) - 0.8) < 0.01
    assert (got.loc[got["p_prose"] > got["p_junk"], "copies"] >= 1).all()


def test_pipeline_and_empty_tables(spark, docs, labels, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).count() > 0
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    labels.write.parquet(f"{scratch}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
    for query in (exact_dedup.document_copies, near_duplicates.document_near_duplicates, sharding.document_shards, fingerprints.document_fingerprints,
                  language_model.document_scores, personal_data.document_personal_data, passages.document_passages, mixing.document_mixture):
        assert query(spark, f"{scratch}/empty").count() == 0


def test_passages_with_a_middle_from_an_earlier_text(spark):
    """Each third text repeats 60 words of the second one; the first has only the middle of them."""
    rng = random.Random(12)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(0, 90, 3):
        passage = text(60)
        rows += [(i, " ".join(text(50) + passage[11:49] + text(50))), *((i + k, " ".join(text(40) + passage + text(40))) for k in (1, 2))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found if r["start"] <= 40 and r["start"] + r["words"] >= 100} == {(i + 2, i + 1) for i in range(0, 90, 3)}


def test_passages_beside_different_words(spark):
    """Two repeated stretches stay, though the words between them differ too much for one passage."""
    rng = random.Random(13)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    a, b = text(45), text(45)
    docs = spark.createDataFrame([(i, " ".join(text(5) + a + text(30) + b + text(5))) for i in range(2)], "doc_id long, text string")
    assert {(r["start"], r["words"], r["edits"]) for r in passages.repeated_passages(docs).collect()} == {(5, 45, 0), (80, 45, 0)}


def test_passages_go_on_past_edits_near_their_ends(spark):
    """51 repeated words of which the 8th and 44th are replaced, or one is left out."""
    rng = random.Random(14)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, lengths = [], {}
    for i in range(0, 60, 2):
        passage = text(51)
        edited = [*passage[:7], "new", *passage[8:43], *["new"] * (i % 4 == 0), *passage[44:]]
        rows += [(i, " ".join(text(30) + passage + text(30))), (i + 1, " ".join(text(20) + edited + text(30)))]
        lengths[i + 1] = len(edited)
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {r["doc_id"] for r in found if r["start"] <= 20 and r["start"] + r["words"] >= 20 + lengths[r["doc_id"]] and r["edits"] == 2}
    assert whole == set(lengths) and len(found) == len(lengths)
