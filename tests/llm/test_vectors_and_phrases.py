"""Exact search, clustering and collocations against plain versions on small
rows made up for the test, odd ones included."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from vaxspark.llm import centroids, phrases, top_products

R = random.Random(8)


def vectors_of(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "id long, vector array<double>, score string").repartition(5)


def odd_vectors(width, n=700, size=1.0):
    # Copies, ties, nulls and non-finite components, made up for the test.
    rows = [(k, [R.gauss(0, size) for _ in range(width)]) for k in range(n)]
    rows += [(n + k, rows[3][1]) for k in range(40)]
    rows += [(2000, None), (2001, [math.nan] * width), (2002, [math.inf] + [0.0] * (width - 1)), (2003, [None] + [1.0] * (width - 1)), (2004, [0.0] * width)]
    return [*rows, (None, [1.0] * width)]


def taking_part(rows, scale):
    good = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(scale * x) for x in v]) for i, v in good]


@pytest.mark.parametrize(("width", "size", "k"), [(64, 0.1, 5), (7, 3.0, 3), (9, 20_000.0, 5), (1, 1.0, 2)])
def test_top_products_equal_brute_force(spark, width, size, k):
    rows = [*odd_vectors(width, size=size), (3000, [0.5] * (width - 1)), (3001, [])]
    frame = vectors_of(spark, rows)
    got = top_products.top_products(frame, frame.where("id % 20 = 0"), k, block_rows=100).collect()
    known = [(i, v) for i, v in taking_part(rows, 256) if i is not None]
    want = set()
    for q, v in known:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in known if i != q)[:k]
            want |= {(q, place + 1, i, -far) for place, (far, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_top_products_with_few_or_no_candidates(spark):
    frame = vectors_of(spark, [(0, [1.0, 2.0]), (1, [1.0, -2.0])])
    assert [tuple(r) for r in top_products.top_products(frame, frame.where("id = 0")).collect()] == [(0, 1, 1, 256 * 256 * -3)]
    assert top_products.top_products(frame.where("id < 0"), frame).count() == 0
    assert top_products.top_products(frame, frame.where("id < 0")).count() == 0


def test_pruning_loses_no_candidate():
    # Clustered vectors, so that most candidates are dropped early.
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((40, 64))[rng.integers(0, 40, 40_000)] * 60 + rng.standard_normal((40_000, 64)) * 5).astype(np.int32)
    block = top_products.VerticalBlock(np.arange(len(rows)), rows.T, int(np.abs(rows).max()))
    query, ids, score = block.search(np.arange(20), rows[:20].T, 5)
    exact = rows[:20].astype(np.int64) @ rows.T.astype(np.int64)
    exact[np.arange(20), np.arange(20)] = -(10**15)
    order = np.argsort(-exact, axis=1, kind="stable")[:, :5]
    assert (ids.reshape(20, 5) == order).all() and (score.reshape(20, 5) == np.take_along_axis(exact, order, 1)).all()


@pytest.mark.parametrize(("width", "size", "k"), [(64, 0.2, 16), (3, 2.0, 5), (2, 0.01, 16)])
def test_clusters_equal_one_at_a_time(spark, width, size, k):
    rows = [*odd_vectors(width, size=size), (3000, [0.5] * (width + 1)), (3001, [])]
    known = [(i, v) for i, v in taking_part(rows, 64) if len(v) == width]
    first = sorted((i is None, hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in known)[:k]
    middle = [v for *_, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(middle))

    for _ in range(3):
        groups = collections.defaultdict(list)
        for _, v in known:
            groups[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if groups[n] else c for n, c in enumerate(middle)]
    own = [(i, *nearest(v)) for i, v in known]
    inertia = collections.Counter()
    for _, distance, n in own:
        inertia[n] += distance
    want = collections.Counter((i, n, d, inertia[n], sum(inertia.values()), ",".join(map(str, middle[n]))) for i, d, n in own)
    got = centroids.cluster_vectors(vectors_of(spark, rows), k, width=width).collect()
    assert collections.Counter(tuple(r) for r in got) == want


def test_clusters_of_few_or_no_vectors(spark):
    frame = vectors_of(spark, [(4, [0.5] * 64), (5, [0.25] * 64)])
    assert sorted((r.id, r.distance) for r in centroids.cluster_vectors(frame).collect()) == [(4, 0), (5, 0)]
    assert centroids.cluster_vectors(frame.where("id < 0")).count() == 0


def plain_collocations(rows, least, longest, most):
    counts = collections.defaultdict(collections.Counter)
    total = collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]
    return out


@pytest.mark.parametrize(("least", "how"), [(5, {}), (9, {"capacity": 50, "table_bits": 8})])
def test_collocations_equal_plain_counts(spark, least, how):
    vocabulary = ["a", "bé", "Ab", "c\x00d", "ß ", "名", "x-y", "(z)"]
    rows = [(R.choice(["en", "de", None]), "".join(w + R.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for w in R.choices(vocabulary, [9, 5, 4, 3, 2, 2, 1, 1], k=R.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " .\n"), ("it", "same " * 5000), *[("en", "once upon a time there was")] * 12, *[("", "empty language")] * 9]
    frame = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(4)
    got = phrases.collocations(frame, least, most=40, **how).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_collocations(rows, least, 5, 40))
    assert phrases.collocations(frame.where("n > 1"), least).count() == 0


def test_score_is_exact_beyond_64_bits(spark):
    counts = [("en", "", 9_000_000_000_000_007), ("en", "a", 3_000_000_019), ("en", "b", 2_000_000_011), ("en", "a b", 1_999_999_973)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, n long")
    got = phrases.ranked_collocations(frame).first()
    assert got.score == 1000 * counts[3][2] * counts[0][2] // (counts[1][2] * counts[2][2])


def test_misra_gries_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(30), 50), rng.integers(100, 10**9, 30_000)])
    rng.shuffle(keys)
    parts = [phrases.MisraGries(12, 1400) for _ in range(2)]
    for k, some in enumerate(np.array_split(keys, 40)):
        parts[k % 2].add(some, np.ones(len(some), np.int64))
    parts[0].merge(parts[1])
    assert parts[0].error > 0 and len(parts[0].keys) <= 1400
    assert set(range(30)) <= set(parts[0].survivors(24).tolist())
