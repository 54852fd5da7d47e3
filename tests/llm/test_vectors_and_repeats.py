"""Hard negatives, whitened vectors and repeated passages, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives, repeated_passages, suffix_arrays, vectors, whitening

ROWS = "vec_id long, label int, embedding array<float>, x string, key string"


def odd_rows(n, seed):
    """Made-up vectors with repeated rows, ties and rows that can't take part."""
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(3)), (np.round(rng.normal(size=5) * 4) / 4).tolist()) for i in range(n)]
    rows += [(n + i, 1, rows[0][2]) for i in range(n // 2)]
    rows += [(900, None, [1.0] * 5), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0, 1.0]), (903, 1, [1.0] * 4 + [float("nan")]),
             (904, 1, [1.0] * 4 + [float("inf")]), (905, 2, [1.0] * 3), (906, 2, []), (None, 1, [1.0] * 5)]
    return [(*r, "x", "k") for r in rows]


@pytest.mark.parametrize("shape", [(1, 1, 1), (7, 5, 9), (33, 64, 50), (70, 3, 65)])
def test_recursive_products(shape):
    rng = np.random.default_rng(0)
    m, k, n = shape
    for most in (10, 1 << 29):
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
        assert np.array_equal(hard_negatives.multiply(a, b, leaf=4), a @ b)


@pytest.mark.parametrize("block", [16_384, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = odd_rows(80, 1)
    use = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, *_ in rows
           if i is not None and label is not None and v and len(v) == 5 and None not in v and np.isfinite(v).all()]
    want = []
    for i, label, v in use:
        if i % 4:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, other, w in use)
        for s, p, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            want += [(i, p, k + 1, j, -s, -t) for k, (t, j, _) in enumerate(near)]
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    found = hard_negatives.hard_negatives(docs, F.col("vec_id") % 4 == 0)
    assert want and sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert hard_negatives.hard_negatives(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("by_count", [True, False])
def test_whitening_equals_plain_algebra(spark, by_count):
    rows = odd_rows(60, 2)
    df = spark.createDataFrame(rows, ROWS).withColumn("x", F.transform(
        vectors.whole("embedding", 1024, 1 << 40), lambda c: c + 1_000_000_000))
    got = whitening.whiten(df, components=3, by_count=by_count).toPandas()
    assert len(got) == 3 * sum(1 for i, _, v, *_ in rows if v and len(v) == 5 and None not in v and np.isfinite(v).all())
    vecs = {i: np.floor(1024 * np.array(v)).astype(int) for i, _, v, *_ in rows if i is not None and (i < 200 or i == 900)}
    x = np.array([*vecs.values(), np.full(5, 1024)])
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    for r in got[got.vec_id.notna()].itertuples():
        v = vecs[r.vec_id]
        assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums))
        assert abs(r.whitened) == pytest.approx(abs((v - sums / n) @ axes[:, -r.component]) / values[-r.component] ** 0.5, abs=1e-7)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, x array<long>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    big = spark.createDataFrame([(i, [10**12 * i, -i]) for i in range(9)], "vec_id long, x array<long>")
    first = {r.vec_id: r.deviation for r in whitening.whiten(big, components=1).collect()}
    assert first[0] == (36 * 10**12) ** 2 + 36**2


@pytest.mark.parametrize("n, letters", [(1, 1), (40, 2), (700, 2), (900, 1), (2000, 4)])
def test_suffixes_and_common_prefixes(n, letters):
    text = np.random.default_rng(n).integers(1, letters + 1, n).astype(np.uint16)
    order, plain = suffix_arrays.suffix_order(text), text.tolist()
    assert order.tolist() == sorted(range(n), key=lambda i: plain[i:])
    shared = suffix_arrays.common_prefixes(text, order, 30)
    for k in range(1, n):
        a, b = plain[order[k - 1]:][:30], plain[order[k]:][:30]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def without_repeats(text: bytes, windows: Counter, width: int) -> tuple[list, bytes]:
    gone = np.zeros(len(text) + 1, bool)
    for i in range(len(text) - width + 1):
        gone[i:i + width] |= windows[text[i:i + width]] > 1
    edges = np.flatnonzero(np.diff(np.append(False, gone).astype(int))).tolist()
    return list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(text, gone) if not g)


@pytest.mark.parametrize("width, block_chars, group", [(40, 4_000_000, 16_384), (40, 1500, 16_384), (40, 1500, 5), (200, 2000, 4)])
def test_repeated_passages_equal_brute_force(spark, width, block_chars, group):
    """In one block and in several, and with common lines spread over shards."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 5))) for _ in range(n))
    line, passage, copy = words(14), words(90), words(120)
    texts = [*(words(30) + line + words(20) for _ in range(40)), *(words(9) + passage + words(9) for _ in range(30)), copy, copy,
             passage, None, "", "x", "ab" * 300, "z" * 4000, "\x00" * 250, "tail " + copy[50:]]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], "doc_id long, text string, kept string, block int")
    plain = [(t or "").encode() for t in texts]
    windows = Counter(t[i:i + width] for t in plain for i in range(len(t) - width + 1))
    found = repeated_passages.without_repeats(docs, width, block_chars, group).collect()
    assert len(found) == len(texts)
    for r in found:
        assert ([tuple(s) for s in r.removed], r.kept) == without_repeats(plain[r.doc_id], windows, width)
        assert r.n_bytes == len(plain[r.doc_id])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a" * 150 + "b" * 60)] * 2 + [(None, "short")] * 2, "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in repeated_passages.without_repeats(docs).collect()) == [b"", b"", b"short", b"short"]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0
