"""Repeated passages, spelling variants and hard negatives against brute force on small, odd rows.

All texts and vectors are made up for the tests.
"""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import hard_negatives, repeats, spelling
from zoneflow.llm.neighbours import with_next


@pytest.mark.parametrize("modulus", repeats.COVERS)
def test_covers_hold_every_difference(modulus):
    cover = repeats.COVERS[modulus]
    assert {(a - b) % modulus for a, b in product(cover, cover)} == set(range(modulus))


@pytest.mark.parametrize("length", [12, 100])
def test_repeated_bytes(spark, length):
    rng = random.Random(length)
    base = "".join(rng.choice("ab é") for _ in range(3000))
    texts = []
    for _ in range(60):
        pieces = [base[a : a + rng.randrange(3 * length)] + "".join(rng.choices("xyz ", k=rng.randrange(length))) for a in rng.choices(range(2900), k=4)]
        texts.append("".join(pieces))
    rows = [(i, t, "x") for i, t in enumerate(texts + [texts[5]] * 2 + [None, "", "a" * 1000, "ab" * 300])]
    seen, want = set(), {}
    for doc, text, _ in rows:
        data = (text or "").encode()
        hit = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            hit[i : i + length] |= window in seen
            seen.add(window)
        want[doc] = (len(data), [tuple(m.span()) for m in re.finditer(b"1+", bytes(hit.astype(np.uint8) + 48))], bytes(np.frombuffer(data, np.uint8)[~hit]))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string")
    found = repeats.find_repeats(docs.repartition(3), length, chunk_bytes=3000, block_keys=500).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == want
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def test_equal_and_missing_ids_keep_one_copy(spark):
    docs = spark.createDataFrame([(d, "words that repeat " * 9) for d in (None, None, 3, 3)], "doc_id bigint, text string")
    kept = [len(r.kept) for r in repeats.find_repeats(docs).collect()]
    assert len(kept) == 4 and sum(n > 0 for n in kept) == 1


@pytest.mark.parametrize("per_pass", [40, 10**6])
def test_variants(spark, per_pass):
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(150)]
    texts = [" ".join(w for w in rng.choices(words, [1 + (i % 7 == 0) * 40 for i in range(150)], k=400)).title() for _ in range(12)] + [None, "", "12 %"]
    lowered = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lowered(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = {}
    for w, n in known.items():
        others = [o for o in known if o != w and near(w, o)]
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form = best if best and known[best] >= 5 * n else None
        want[w] = [form, None, n, len(others), known[form] if form else None]
    for w in want:
        root = w
        while want[root][0]:
            root = want[root][0]
        want[w][1] = root
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: list(r)[1:] for r in spelling.group_variants(docs, 3, 2, 5, per_pass).collect()}
    assert got == want and any(w[0] for w in want.values())
    assert spelling.group_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("per_lot", [4, 1000])
def test_negatives(spark, per_lot):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), rng.integers(-9, 10, 4).astype(float).tolist()) for i in range(300)]
    odd = [(None, 1, [1.0] * 4), (900, None, [1.0] * 4), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0]), (903, 1, [float("nan")] * 4), rows[7], (910, 1, [0.0] * 4)]
    vectors = np.array([v for _, _, v in rows] + [[0.0] * 4])
    ids, labels = np.array([*range(300), 910]), np.array([*(l for _, l, _ in rows), 1])
    want = set()
    for a in [*range(0, 300, 10), 300]:
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            found = [j for j in order if labels[j] != labels[a] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            want |= {(int(ids[a]), int(ids[p]), k, int(ids[j]), score[p], score[j]) for k, j in enumerate(found, 1)}
    df = spark.createDataFrame(rows + odd, "vec_id bigint, label int, vector array<double>").withColumn("score", F.lit("x"))
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, per_lot=per_lot)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0


def test_next_rows_with_repeated_and_missing_keys(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 2, 3, *range(20, 27)]), rng.choice("abcd")) for _ in range(60)]
    found = with_next(spark.createDataFrame(rows, "doc_id bigint, part string")).collect()
    assert Counter(tuple(r.row) for r in found) == Counter(rows) == Counter(tuple(r.next) for r in found)
    keys = sorted((-1 if k is None else k) for k, _ in rows)
    number = lambda r: -1 if r.doc_id is None else r.doc_id
    assert Counter((number(r.row), number(r.next)) for r in found) == Counter(zip(keys, keys[1:] + keys[:1]))
