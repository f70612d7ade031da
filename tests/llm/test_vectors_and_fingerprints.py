"""Whitening, hard negatives and SimHash groups against brute force on small rows made up for these tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import hard_negatives, simhash, whitening

VECTORS = "vec_id long, embedding array<double>, label int, id string, x double, size int"
ODD = {900: None, 901: [1.0, None] * 3, 902: [float("nan")] * 6, 903: [], 904: [float("inf")] * 6}


def table_of(spark, vectors, labels=None):
    rows = [(i, v, (labels or {}).get(i), "i", 0.5, 9) for i, v in vectors.items()]
    return spark.createDataFrame(rows, VECTORS)


def whitened(df):
    rows = df.collect()
    ids, places = sorted({r.vec_id for r in rows}), {r.component for r in rows}
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == len(ids) * len(places)
    return ids, found


def test_whitening_matches_a_local_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 60)  # many blocks ...
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 4)  # ... in both directions
    rng = np.random.default_rng(1)
    mix = rng.normal(0, 1, (6, 6))
    vectors = {i: list(map(float, mix @ rng.normal(0, 2, 6) + 5)) for i in range(300)}
    vectors |= {300: vectors[7], 301: vectors[7]}
    shorter = {950: [1.0, 2.0]}
    ids, found = whitened(whitening.whiten(table_of(spark, vectors | ODD | shorter), most=4))
    assert ids == sorted(vectors)
    x = np.floor(64 * np.array([vectors[i] for i in ids]))
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    for c in range(4):
        want = centred @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        got = np.array([found[i, c + 1].whitened for i in ids])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-9)
        assert found[0, c + 1].explained == pytest.approx(values[-1 - c] / values.sum())
    whole = x.astype(int) + 1_000_000
    for i, row in zip(ids, whole):
        assert found[i, 1].deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, whole.sum(axis=0)))
    assert all(r.identity_error < 1e-9 and r.n == len(x) for r in found.values())


def test_whitening_of_vectors_without_variance(spark):
    flat = {i: [float(i), 2 * float(i), 3.0] for i in range(20)}
    _, found = whitened(whitening.whiten(table_of(spark, flat)))
    assert abs(found[0, 1].whitened) > 1 and found[0, 2].whitened is None and found[0, 3].whitened is None
    _, found = whitened(whitening.whiten(table_of(spark, {1: [1.0, 2.0], 2: [1.0, 2.0]})))
    assert {(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in found.values()} == {(None, None, None, 0)}
    assert whitening.whiten(table_of(spark, ODD)).count() == 0


def mined(vectors, labels, anchors, k):
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items() if labels.get(i) is not None}
    want = set()
    for a in anchors:
        score = {i: int(v @ whole[a]) for i, v in whole.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            window = [i for i in best if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(window[:k], 1)}
    return want


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "PRODUCTS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (3, 6))
    vectors = {i: list(map(float, centres[i % 3] + rng.normal(0, 0.6, 6))) for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 420)}  # ties
    labels = {i: i % 3 if i % 5 else (i + 1) % 3 for i in vectors} | {17: None, 18: 99} | dict.fromkeys(ODD, 1)
    df = table_of(spark, vectors | ODD | {950: [1.0, 2.0]}, labels | {950: 1})
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 9 == 0, k=3).collect()]
    want = mined(vectors, labels, [i for i in vectors if i % 9 == 0 and labels[i] is not None], 3)
    assert len(want) > 100 and len(got) == len(want) and set(got) == want
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_products_beyond_doubles_are_exact():
    a, b = np.array([[2**31 + 1, 1]]), np.array([[2**31 - 1, 1], [3, 4]])
    assert hard_negatives.inner_products(a, b).tolist() == [[2**62, 3 * (2**31 + 1) + 4]]


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split(" ") if w]
    words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_slow_count(monkeypatch):
    monkeypatch.setattr(simhash, "HASHES", 50)
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one TWO\tthree", "É é\va b c", "a b c d", "a  b c d e"]
    texts += [" ".join(rng.choice("ab cd ef GH Ü".split()) for _ in range(n)) for n in (3, 4, 5, 49, 52, 53, 54, 400, 7)]
    assert simhash.fingerprints(texts).tolist() == [slow_fingerprint(t) for t in texts]
    assert simhash.fingerprints([]).tolist() == []


def test_texts_with_close_fingerprints_are_grouped(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(50)}" for _ in range(400)]
    texts = [" ".join(base)] * 3 + [None, "", " "] + [f"other text {i} here" for i in range(30)]
    for i in range(40):
        near = list(base)
        near[rng.randrange(400)] = f"x{i}"
        texts.append(" ".join(near))
    rows = [(i, t, "i", 1, "f") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, key int, fingerprint string")
    got = {r.doc_id: r for r in simhash.fingerprint_components(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {i: r.component_id for i, r in got.items()} == grouped(prints)
    assert simhash.fingerprint_components(docs.limit(0)).count() == 0


def grouped(prints):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    return dict(enumerate(root))


@pytest.mark.parametrize("part", [8192, 16])
def test_links_join_all_close_fingerprints(spark, part):
    # A chain, a crowd within few bits of one value, and strangers; small parts split the crowd over many tasks.
    rng = random.Random(6)
    prints = {sum(1 << b for b in range(4 * i)) for i in range(16)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    prints = sorted(prints)
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = simhash.close_links(spark.createDataFrame(signed, "id long, fingerprint long"), part=part).collect()
    root = list(range(len(prints)))
    for a, b in links:
        assert (prints[a] ^ prints[b]).bit_count() <= 4
        x, y = sorted((root[a], root[b]))
        root = [x if r == y else r for r in root]
    assert dict(enumerate(root)) == grouped(prints)
