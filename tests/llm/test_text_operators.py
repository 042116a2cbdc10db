"""Text operators against brute force on small rows, odd ones included.

All texts, addresses and numbers below are made up for the tests.
"""

import math
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import (
    contamination, jobs, mixing, near_copies, private_data, quality, selection, sharding, sketches, suffix_tree,
    token_totals, urls,
)
from zoneflow.llm.components import smallest_reachable
from zoneflow.llm.words import words_of

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone cloud amber violet copper meadow lantern harbour willow ember quartz".split()


def make(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(20, 80))) for _ in range(120)]
    near = [made[0] + " " + w for w in WORDS]
    return made + near + [made[1]] * 30 + [None, "", "  \n", "one", "word " * 20_000]


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(500, n) for n in range(501, 900)] + [(None, 1), (3, 3)]
    low = {}
    find = lambda x: x if low.setdefault(x, x) == x else find(low[x])
    for a, b in edges:
        if a is not None:
            a, b = sorted((find(a), find(b)))
            low[b] = a
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {x: find(x) for x in low if find(x) != x}


def test_any_four_positions_hold_a_triple():
    assert all(any(set(t) <= set(four) for t in near_copies.TRIPLES) for four in combinations(range(8), 4))


@pytest.mark.parametrize("block", [3, 8192])
def test_links_connect_all_close_marks(spark, block):
    rng = random.Random(3)
    marks = {rng.getrandbits(63) for _ in range(200)}
    for mark in list(marks)[:40]:
        for _ in range(6):
            mark ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5)))
            marks.add(mark)
    links = near_copies.close_links(spark.createDataFrame([(m,) for m in marks], "mark bigint"), block=block)
    got = {r.node: r.component for r in smallest_reachable(links).collect()}
    want = [(a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= 4]
    expected = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(want, "a bigint, b bigint")).collect()}
    assert got == expected


def test_near_copies_form_one_group(spark, texts, empty):
    rows = {r.doc_id: r for r in near_copies.near_copies(make(spark, texts)).collect()}
    marks = [near_copies.fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        step = [min(component[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4 or i == j) for i in range(len(texts))]
        if step == component:
            break
        component = step
    assert [rows[i].component_id for i in range(len(texts))] == component
    kept = near_copies.drop_near_copies(make(spark, texts)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(component))
    assert near_copies.near_copies(empty).count() == 0


@pytest.mark.parametrize("per_pass", [5, 10**6])
def test_benchmark_text_against_brute_force(spark, texts, empty, per_pass):
    items = [("a", " ".join(texts[0].split()[3:19])), ("b", texts[2].upper()), ("c", "quartz, willow!"), ("c", "quartz, willow!"), (None, "one"), ("d", None), ("e", "")]
    found = contamination.find_benchmark_text(make(spark, texts), spark.createDataFrame(items, "item_id string, text string"), words_per_pass=per_pass)
    windows = [(i, w) for i, t in items if i and t for w in contamination.windows_of(contamination.words_of(t), 13)]
    for row in found.collect():
        words = contamination.words_of(row.text)[:2000]
        hit, names = set(), set()
        for item, w in windows:
            for at in range(len(words) - len(w) + 1):
                if tuple(words[at : at + len(w)]) == w:
                    hit.update(range(at, at + len(w)))
                    names.add(item)
        assert {n for h in row.found.hits for n in range(h.start, h.end)} == hit and row.found["items"] == sorted(names)
    no_items = spark.createDataFrame([], "item_id string, text string")
    assert contamination.drop_contaminated(make(spark, texts), no_items).count() == len(texts)
    assert contamination.drop_contaminated(empty, no_items).count() == 0


def test_kth_largest(spark):
    values = [1.5, None, 2.0, 2.0, -7.0, 1e9] + [0.1 * i for i in range(50)]
    df, known = spark.createDataFrame([(v,) for v in values], "v double"), sorted((v for v in values if v is not None), reverse=True)
    assert [selection.kth_largest(df, "v", k) for k in (1, 2, 7, 40, 55)] == [known[k - 1] for k in (1, 2, 7, 40, 55)]
    assert selection.kth_largest(df, "v", 0) is None and selection.kth_largest(df, "v", 56) is None


def test_repetitive_text_is_not_sampled(spark, empty):
    rng = random.Random(8)
    good = [" ".join(rng.choices(WORDS, k=60)) for _ in range(200)]
    bad = [" ".join(w for w in rng.choices(WORDS, k=6) for _ in range(10)) + "!!" for _ in range(100)]
    docs = make(spark, good + bad + [None, ""])
    target = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id bigint")
    rows = {r.doc_id: r.sampled for r in quality.resample(docs, target, buckets=256).collect()}
    assert sum(rows[i] for i in range(1, 200, 2)) >= 98 and not any(rows[i] for i in range(200, 300))
    assert quality.resample(docs, target, k=25, buckets=256).where("sampled").count() == 25
    assert {r.doc_id for r in quality.keep_sampled(docs, target, buckets=256).collect()} == {i for i, s in rows.items() if s}
    assert quality.resample(empty, target).count() == quality.keep_sampled(empty, target).count() == 0
    few = quality.ngram_weights(docs, target, buckets=256, target_sample=25)
    weight = {r.doc_id: r.w for r in docs.select("doc_id", quality.log_weight(few).alias("w")).collect()}
    assert min(weight[i] for i in range(200)) > max(weight[i] for i in range(200, 300))


def test_words_of_a_slice_are_those_of_its_texts():
    texts = ["Été one", "two Ünd", "THREE ñandú", "", "vier fünf"]
    found = words_of(pa.array(texts).slice(1, 4))
    assert [found.distinct[c] for c in found.code] == ["two", "Ünd", "three", "ñandú", "vier", "fünf"]
    assert found.text.tolist() == [0, 0, 1, 1, 3, 3]


def test_rates_meet_the_targets(spark, empty):
    rng = random.Random(4)
    made = [" ".join(rng.choices(WORDS[:6] if i % 4 else WORDS[6:], k=50)) for i in range(400)] + [None, ""]
    labelled = spark.createDataFrame([(i, "many" if i % 4 else "few") for i in range(0, 400, 3)] + [(1, None)], "doc_id bigint, domain string")
    targets = {"many": 0.5, "few": 0.5}
    rows = mixing.mix(make(spark, made), labelled, targets).collect()
    totals = [sum(r.rate * r.n_tokens * r.posterior[k] for r in rows) for k in (0, 1)]
    assert len(rows) == 402 and min(r.rate for r in rows) >= 0
    assert abs(totals[0] / sum(totals) - 0.5) < 0.01
    assert mixing.mix(empty, labelled, targets).count() == 0


def test_copies_and_absent_domains_leave_clean_text_alone(spark):
    """Made-up text: copies of one rude document must not make its other words count as rude."""
    rng = random.Random(5)
    common = [f"word{i}" for i in range(300)]
    clean = [" ".join(rng.choices(common, k=rng.choice((20, 400)))) for _ in range(300)]
    copied = " ".join(rng.choices(common, k=60)) + " rudeword"
    rude = [copied] * 60 + [" ".join(rng.choices(common, k=40)) + " rudeword" for _ in range(40)]
    labelled = spark.createDataFrame(
        [(i, "clean" if i < 300 else "rude") for i in range(0, 400, 2)], "doc_id bigint, domain string"
    )
    mixed = mixing.mix(make(spark, clean + rude), labelled, {"clean": 0.98, "rude": 0.01, "absent": 0.01})
    rates = {r.doc_id: r.rate for r in mixed.collect()}
    held_out = range(1, 400, 2)
    assert sum(rates[i] > 0.8 for i in held_out if i < 300) >= 145
    assert sum(rates[i] < 0.3 for i in held_out if i >= 300) >= 48
    assert max(rates.values()) < 1.5


def test_hilbert_curve_steps_to_neighbours(spark):
    cells = spark.createDataFrame([(list(c),) for c in product(range(8), repeat=3)], "c array<int>")
    rows = sorted((h, c) for c, h in cells.select("c", sharding.hilbert_index(F.col("c"), 3, 3)).collect())
    assert [h for h, _ in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(spark, texts, empty):
    docs = make(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, "en"))
    rows = sharding.shard(docs, ("lang", "source", "n_chars"), ("doc_id",)).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.shard_documents(docs, ("lang", "n_chars")).count() == len(texts)
    assert sharding.shard(empty, ("lang",), ("doc_id",)).count() == 0


def test_url_rules(spark):
    rules = urls.prefix_rules(spark, jobs.URL_RULES)
    cases = {
        None: (None, "allow"), "no scheme": (None, "allow"), "http://a.com": (None, "allow"), "http://a.COM/": ("com/", "allow"),
        "https://x.example.com/en/1": ("example.com/en/", "block"), "https://www.example.com/en/1?q": ("www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("com/", "allow"), "http://a.org/b.com/": (None, "allow"), "http://net/fr/": ("net/fr/", "block"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*cases, *cases]], "url string, verdict string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in got)
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(6)
    long = [f"w{rng.randrange(10**6)}" for _ in range(8000)]
    pairs = [(" ".join(long), " ".join(long[1000:3000])), ("", None), ("a b", "a b"), ("a b", "a c"), ("a", "")]
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(sketches.containment(a, b)).collect()]
    assert got[0] > 0.97 and got[1:] == [1.0, 1.0, 0.0, 0.0]


def test_long_texts_contain_short_ones(spark):
    rng = random.Random(8)
    long = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    pairs = [(" ".join(long), " ".join(long[i : i + 12])) for i in range(0, 2400, 12)]
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(sketches.containment(a, b)).collect()]
    assert sum(got) / len(got) > 0.97


def test_base_spans_match_the_plain_patterns():
    assert private_data.base_spans("a@b.c, 1.2.3.4 +1 (234) 555-0000") == [("email", 0, 5), ("ip", 7, 14), ("phone", 15, 32)]
    assert private_data.base_spans("256.1.1.1 a@@b.c 4111 1111 1111 1111") == [("card", 17, 36)]
    assert private_data.base_spans("7" * 200_000) == []


def test_context_finds_identifiers_of_unknown_format(spark, empty):
    made = [f"sea member phone: +1 (234) 555-{i:04}" for i in range(20)] + ["sky member phone: 555-01234", "year 20201 passed", None, ""]
    rows = {r.doc_id: r for r in private_data.find_private_data(make(spark, made)).collect()}
    assert [tuple(s) for s in rows[20].added] == [("phone", 18, 27)] and len(rows[0].base) == 1
    assert rows[21].added == rows[22].added == rows[23].base == []
    assert private_data.find_private_data(empty).count() == 0


def test_context_finds_spaced_numbers_and_spelt_addresses(spark):
    # Numbers and addresses are made up for the test.
    made = [f"sea phone: +1 (234) 555-{i:04}" for i in range(60)] + [f"sky write to: u{i}@host.example" for i in range(60)]
    hidden = {
        "phone": ["044 123 45 67", "0441 234567", "(044) 123-45.67"],
        "email": ["name(at)host.org", "name [at] host [dot] org", "name@localhost", "name_at_host.org"],
    }
    cases = [(kind, value) for kind, values in hidden.items() for value in values]
    made += [f"{'phone' if kind == 'phone' else 'write to'}: {value}, thanks" for kind, value in cases]
    rows = {r.doc_id: r.added for r in private_data.find_private_data(make(spark, made)).collect()}
    for i, (kind, value) in enumerate(cases, 120):
        assert [(s.kind, made[i][s.start : s.end]) for s in rows[i]] == [(kind, value)]


def test_numbers_beside_known_formats_are_candidates():
    found = lambda t: [c[3] for c in private_data._candidates(t, private_data.base_spans(t)) if c[0] is None]
    assert found("tel:044 123 45 67 1.2.3.4 ab-12345 12 of 2020.") == ["044 123 45 67", "ab-12345", "2020"]
    assert len(found("1 " * 200_000 + "1x")) == 1 and found("(at)" * 50_000 + "." * 200_000) is not None


def test_totals_follow_changes_and_ignore_repeats(spark, tmp_path):
    counts = lambda rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, tokens bigint")
    store = token_totals.TokenTotals(spark, str(tmp_path))
    assert store.totals().count() == 0
    first = [("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, None, "v1", None)]
    assert store.commit("one", token_totals.inserted(counts(first)))
    assert not store.commit("one", token_totals.inserted(counts(first)))
    assert store.commit("two", token_totals.revised(counts(first[:1]), counts([("a", "en", "v2", 12)])))
    assert store.commit("three", token_totals.deleted(counts(first[2:])))
    assert {tuple(r) for r in store.totals().collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 12)}


def test_suffix_tree_beats_word_frequencies(spark, empty):
    rng = random.Random(9)
    after = {w: rng.sample(WORDS, 2) for w in WORDS}
    def walk():
        words = [rng.choice(WORDS)]
        while len(words) < 40:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)
    made = [walk() for _ in range(300)] + [None, "", "never seen"]
    docs = make(spark, made).withColumn("held_out", F.col("doc_id") % 3 == 0)
    rows = {r.doc_id: r for r in suffix_tree.score(docs).collect()}
    train = Counter(w for i, t in enumerate(made) if i % 3 for w in re.findall(r"\S+", t or "") + [""])
    n = sum(train.values())
    base = [sum(math.log10((train[w] + 1) / (n + len(train) + 1)) for w in (t or "").split() + [""]) for t in made]
    assert all(math.isclose(rows[i].base_score, b, abs_tol=1e-9) for i, b in enumerate(base))
    assert all(rows[i].score > rows[i].base_score + 10 for i in range(0, 300, 3))
    assert rows[300].n_tokens == rows[301].n_tokens == 1 and rows[302].n_tokens == 3
    assert suffix_tree.score(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_contexts_count_alike_in_a_large_corpus(spark):
    rng = random.Random(4)
    filler = [" ".join(rng.choices(WORDS, k=1000)) for _ in range(1500)]
    docs = make(spark, filler + ["rare pair"] * 12 + ["rare pair"])
    row = suffix_tree.score(docs.withColumn("held_out", F.col("doc_id") == 1512)).where("held_out").first()
    assert row.train_tokens > 1_500_000 and row.score > row.base_score + 8


def test_scoring_leaves_no_shuffles_of_its_steps(spark):
    """Only the kept chunks and the last count may have some; those of all steps would pile up to many times the input."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffles = lambda: {f.name.split("_")[1] for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before = shuffles()
    assert suffix_tree.score(make(spark, ["one two"] * 20).withColumn("held_out", F.lit(False))).count() == 20
    until = time.monotonic() + 20  # files are removed in the background
    while len(shuffles() - before) > 2 and time.monotonic() < until:
        time.sleep(0.2)
    assert len(shuffles() - before) <= 2


def test_hashes_take_less_room_in_order():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 100_000, np.uint64)
    assert (suffix_tree.unpack_hashes(suffix_tree.pack_hashes(hashes)) == hashes).all()
    order, bucket = suffix_tree._by_bucket(hashes, 7)
    assert (np.diff(bucket[order].astype(int)) >= 0).all() and set(bucket) == set(range(7))
    assert len(suffix_tree.pack_hashes(hashes[order])) < 0.85 * hashes.nbytes


def test_a_chunk_is_freed_before_the_next(monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(str(rng.randrange(50_000)) for _ in range(30_000)) for _ in range(4)]
    batches = [pa.record_batch([pa.array([i]), pa.array([t]), pa.array([True])], ["doc_id", "text", "training"]) for i, t in enumerate(texts)]
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 1)
    monkeypatch.setattr(suffix_tree.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))

    def most(some: list) -> int:
        tracemalloc.start()
        assert sum(1 for _ in suffix_tree._chunks(iter(some))) == len(some)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    most(batches[:1])
    assert most(batches) < 1.1 * most(batches[:1])


def test_words_that_three_words_predict(spark):
    rng = random.Random(3)
    pieces = ["amber on stone river", "copper on stone cloud", "violet by stone meadow"]
    docs = make(spark, [" ".join(rng.choices(pieces, k=60)) for _ in range(60)])
    rows = suffix_tree.score(docs.withColumn("held_out", F.col("doc_id") < 5)).where("held_out").collect()
    assert all(r.score > -60 * math.log10(3) - 6 for r in rows)


def _plain_scores(texts, held_out):
    """Scores under a tree that tests every context of every length, one after the other."""
    tokens = [[""] + (t or "").split() + [""] for t in texts]
    learnt = [t for i, t in enumerate(tokens) if i not in held_out]
    words = Counter(w for t in learnt for w in t[1:])
    n = sum(words.values())
    chance = {(i, at): (words[w] + 1) / (n + len(words) + 1) for i, t in enumerate(tokens) for at, w in enumerate(t) if at}
    for length in range(1, max(map(len, tokens))):
        after = {}
        for i, t in enumerate(tokens):
            for at in range(length, len(t)):
                after.setdefault(tuple(t[at - length : at]), []).append((i, at))
        for places in after.values():
            follow = Counter(tokens[i][at] for i, at in places if i not in held_out)
            total = sum(follow.values())
            if total < suffix_tree.STATE_COUNT:
                continue
            shorter = {tokens[i][at]: chance[i, at] for i, at in places}
            gain = lambda b: sum(c * math.log((1 - b) * (c - 1) / (total - 1) / shorter[w] + b) for w, c in follow.items())
            back = max(suffix_tree.BACKOFF.tolist(), key=gain)
            if gain(back) >= suffix_tree.DIVERGENCE * total:
                chance.update({(i, at): (1 - back) * follow[tokens[i][at]] / total + back * shorter[tokens[i][at]] for i, at in places})
    return [sum(math.log10(chance[i, at]) for at in range(1, len(t))) for i, t in enumerate(tokens)]


def test_contexts_of_any_length_against_a_plain_tree(spark):
    """Two openings decide the last word, over more words than any step tests at once and past lengths without a state."""
    rng = random.Random(6)
    between = " ".join(f"w{n}" for n in range(45))
    made = [f"{a} {between} {b}" for a, b in (("amber", "river"), ("copper", "stone"))] * 15
    made += [" ".join(rng.choices(WORDS[:3], k=rng.randint(0, 60))) for _ in range(60)] + [None, "same " * 50, "same " * 50]
    docs = make(spark, made).repartition(5, "doc_id").withColumn("held_out", F.col("doc_id") < 2)
    rows = {r.doc_id: r for r in suffix_tree.score(docs).collect()}
    expected = _plain_scores(made, {0, 1})
    assert all(math.isclose(rows[i].score, s, abs_tol=1e-3) for i, s in enumerate(expected))
