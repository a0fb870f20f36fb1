"""Operators that compare rows with each other, against brute force on small tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from litigia.llm import exact_copies, golay, mixing, near_copies, vectors
from litigia.llm.components import connected_components
from litigia.llm.ranks import with_position


def groups_of(ids, links):
    """The smallest id that each id reaches."""
    above = {i: i for i in ids}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return {i: top(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(20, 60)), (5, 5), (3, 4), (4, 3), (3, 4)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of({i for link in links for i in link}, links)
    want.pop(5)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_positions_number_all_rows(spark):
    got = with_position(spark.range(5000).repartition(7), F.desc("id")).collect()
    assert all(r.position == 4999 - r.id for r in got)


def test_exact_copies_equal_brute_force(spark):
    texts = ["a b", "ab", " a\tb ", "a b c", None, "", "\n", "A b", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + " 1", "a\xa0b", "ab"]
    docs = spark.createDataFrame([(10 + i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, keep_id string")
    by_text = defaultdict(list)
    for i, text in enumerate(texts):
        by_text[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), 10 + i))
    want = {i: (min(group)[1], len(group)) for group in by_text.values() for _, i in group}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.find_copies(docs).collect()} == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {keep for keep, _ in want.values()}
    assert exact_copies.find_copies(docs.limit(0)).count() == 0


def test_repeated_rows_keep_a_result_each(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, " a", "y"), (3, None, None)], "doc_id long, text string, chars string")
    got = sorted(map(tuple, exact_copies.find_copies(docs, keep=("chars",)).collect()), key=str)
    assert got == [(1, "x", 2, 3), (1, "x", 2, 3), (2, "y", 2, 3), (3, None, 3, 1)]


def test_rows_without_an_id_are_told_apart_by_text(spark):
    rows = [(None, "a  b", "x"), (1, "a b", "x"), (2, "ab", "x"), (None, "only here", "x"), (None, "only  here", "x"), (None, None, "x"), (3, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = exact_copies.drop_copies(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], rows[4], rows[5], rows[6]])
    assert {r.keep_id for r in exact_copies.find_copies(docs).where("group_size = 3").collect()} == {1}

    texts = [(None if i % 2 else i, f"text {i}", "b" if i % 3 else "a") for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs)
    taken = Counter(r.source for r in mixing.take(docs, mix).where("doc_id IS NULL").collect())
    assert taken == Counter({r.source: r.n for r in mix.where("doc_id IS NULL").groupBy("source").agg(F.sum("copies").alias("n")).collect()})
    assert min(taken["a"], taken["b"]) > 0


def test_golay_keys_of_close_words_meet():
    table, rng = golay.correction_table(), np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 2000)
    flips = [0, 1 << 22, 1, *(1 << rng.integers(0, 23, 40) | 1 << rng.integers(0, 23, 40))]
    keys = golay.fuzzy_keys(words, table)
    for flip in flips:
        other = golay.fuzzy_keys(words ^ flip, table)
        assert (keys[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("crowd", [near_copies.CROWD, 2])
def test_fingerprint_links_lose_no_connection(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    rng = random.Random(4)
    prints = {0, 1, 3, 7, (1 << 64) - 1, 1 << 63}
    for _ in range(30):
        middle = rng.getrandbits(64)
        for _ in range(25):
            prints.add(middle)
            middle ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (1 << rng.randrange(64) if rng.random() < 0.2 else 0)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = connected_components(near_copies.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")))
    got = {i: i for i in signed} | {r.id: r.component for r in found.collect()}
    links = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert got == groups_of(signed, links)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition(spark):
    texts = [None, "", " \n", "One", "ÀB two", "a b c", "A  b\tc", "the cat sat on the mat " * 50, "É\x1cx y z w", "same same same same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_copies.group_near_copies(docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {got[i].component_id for i in (0, 1, 2)} == {0} and got[6].component_id == 5
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    sources = ["b"] * 3000 + ["a"] * 400 + [None] * 300 + ["z"] * 5 + ["é"] * 200
    rows = [(i, s, "w " * rng.choice([0, 1, 5, 30, 200]) if i % 50 else None) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    mix = mixing.mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mix:
        assert 0 <= r.copies <= 3 and r.size == len((rows[r.doc_id][2] or "").split())
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert len(mix) == len(rows) and abs(sum(target.values()) - sum(size.values())) < 1e-3
    for source, words in target.items():
        assert words <= 3 * size[source] + 1e-6 and abs(taken[source] - words) <= 200
    uncapped = {s for s in target if target[s] < 3 * size[s] - 1e-6}
    weights = {"a": 1, "b": 2, "z": 3, "é": 1, None: 2}
    assert len({round(target[s] / weights[s], 3) for s in uncapped}) == 1
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mix}
    repeated = Counter(r.doc_id for r in mixing.take(docs, mixing.mix_sources(docs)).collect())
    assert repeated == Counter({r.doc_id: r.copies for r in mix if r.copies})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows_in_ball", [vectors.BALL_ROWS, 9])
def test_vector_links_equal_brute_force(spark, monkeypatch, rows_in_ball):
    monkeypatch.setattr(vectors, "BALL_ROWS", rows_in_ball)
    rng = np.random.default_rng(8)
    rows = []
    for label in (0, 1):
        for centre in rng.normal(size=(12, 8)):
            rows += [(label, (centre + rng.normal(size=8) * 0.18) * rng.uniform(0.1, 9)) for _ in range(10)]
    table = [(i, [float(x) for x in v], label, "x") for i, (label, v) in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [nan] * 8, [inf] + [1.0] * 7, [None] * 8, [1.0, 2.0]]
    table += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, table[0][1], None, "x"), (2001, table[0][1], 0, "x")]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, kept string")
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in table if i < 1000 or i == 2001]
    links = [(i, j) for k, (i, v, a) in enumerate(usable) for j, w, b in usable[k + 1 :] if a == b and v @ w >= 0.93]
    degree, part = Counter(i for link in links for i in link), groups_of([r[0] for r in table], links)
    assert len(links) > 200
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.link_vectors(df).collect()}
    assert got == {r[0]: (degree[r[0]], part[r[0]], part[r[0]] == r[0]) for r in table}
    assert vectors.link_vectors(df.limit(0)).count() == 0


def test_copies_repeated_rows_and_missing_ids_have_one_result(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(None, one, 0), (3, one, 0), (3, one, 0), (5, one, 0), (7, [0.99, 0.1, 0.0], 0), (8, other, 0), (8, one, 1), (9, other, 0)]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = [(None, 0, None, False), (3, 2, 3, True), (3, 2, 3, True), (5, 2, 3, False), (7, 2, 3, False), (8, 1, 8, True), (8, 1, 8, True), (9, 1, 8, False)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_far_balls_are_never_compared(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BALL_ROWS", 20)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(40, 16))
    units = np.concatenate([centre + rng.normal(size=(50, 16)) * 0.15 for centre in centres])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, (0, 16), 1, [float(x) for x in v]) for i, v in enumerate(units)], "point long, label struct<label:int,components:int>, copies long, unit array<double>")
    balls, pairs = vectors.near_balls(df, 0.93)
    of = {r.point: r.ball for r in balls.select("point", "ball").collect()}
    met = {frozenset((r.a, r.b)) for r in pairs.collect()}
    sizes = Counter(of.values())
    assert set(of) == set(range(2000)) and max(sizes.values()) <= 40
    assert len(met) < 0.25 * len(sizes) * (len(sizes) + 1) / 2
    i, j = np.nonzero(np.triu(units @ units.T >= 0.93, 1))
    assert len(i) > 1000 and all(frozenset((of[a], of[b])) in met for a, b in zip(i.tolist(), j.tolist()))
