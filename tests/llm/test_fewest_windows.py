"""Packing by the sum-of-squares rule: whole documents, gapless windows, and the rule against its definition.

All texts are made up for the tests.
"""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.fewest_windows import OpenWindows, pack_fewest, plan_windows

WINDOW = 64


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = "red blue green tree house river stone cloud é 漢字".split()
    long = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 5, 30, 62, 63, 64, 65, 200, 3000, *[rng.randrange(90) for _ in range(60)])]
    return list(enumerate([None, "", " ", *long])) + [(7, "twice"), (7, "twice"), (None, "no id"), (None, None)]


def test_every_id_lies_in_one_place(spark, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, length string, task int").repartition(5)
    pieces = pack_fewest(docs, WINDOW).collect()
    want = []
    for i, text in texts:
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % WINDOW or WINDOW
        cuts = [0, *range(first, len(ids) + 1, WINDOW)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4"))) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    order = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted((tuple(p)[:5] for p in pieces), key=order) == sorted(want, key=order)
    windows = defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    for held in windows.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= WINDOW
    assert len(windows) <= 1.02 * sum(p["length"] for p in pieces) / WINDOW + 1


def test_no_documents_no_windows(spark):
    assert pack_fewest(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chosen_gap_has_the_smallest_sum_of_squares():
    rng, state = random.Random(3), OpenWindows(20)
    for _ in range(400):
        length = rng.randint(1, 20)

        def squares(gap):
            after = state.count.copy()
            after[gap] -= gap < 20
            after[gap - length] += 1
            return int((after[1:20] ** 2).sum())

        gaps = [g for g in range(length, 21) if g == 20 or state.count[g]]
        gap = state.sum_of_squares_gap(length)
        assert gap in gaps and squares(gap) == min(map(squares, gaps))
        state.place(length, 1, state.sum_of_squares_gap)


@pytest.mark.parametrize("counts,windows", [({}, 0), ({1: 5000}, 5), ({1024: 7}, 7), ({300: 10**9}, 333_333_334), ({700: 500, 324: 500}, 500),
                                            ({600: 10, 424: 9, 1: 1}, 10)])
def test_plans_take_all_pieces_in_few_windows(counts, windows):
    plan = plan_windows(counts, 1024)
    held = defaultdict(int)
    for times, lengths in plan:
        assert sum(lengths) <= 1024
        for n in lengths:
            held[n] += times
    assert held == counts and sum(times for times, _ in plan) == windows
