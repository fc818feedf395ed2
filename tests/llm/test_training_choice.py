"""Hard negatives and importance resampling against plain restatements, on made-up rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from orderlens.llm import hard_negatives, importance, radix
from tests.llm.test_documents import documents

VECTORS = "vec_id long, embedding array<float>, label int, vector string, row_block int"


@pytest.mark.parametrize("bits", [8, 22, 24, 28])
@pytest.mark.parametrize("shape", [(70, 64, 130), (33, 65, 99), (200, 3, 40), (1, 1, 1)])
def test_products_are_exact(shape, bits):
    random = np.random.default_rng(2)
    m, k, n = shape
    a, b = random.integers(-(2**bits), 2**bits, (m, k)), random.integers(-(2**bits), 2**bits, (k, n))
    assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_products_at_the_end_of_the_range_are_exact():
    a, b = np.array([[-(2**63), 2**53 + 1]]), np.array([[1, 0], [0, 1]])
    assert hard_negatives.multiply(a, b).tolist() == a.tolist()
    assert hard_negatives.multiply(a[:, :0], b[:0]).tolist() == [[0, 0]]


def test_best_scores_of_rows_prefer_first_columns():
    scores = np.array([[5, 7, 7, 9, 7], [1, 2, 3, 4, 5], [-3, -3, -3, -3, -3]])
    allowed = np.array([[1, 1, 1, 0, 1], [0, 0, 0, 0, 0], [0, 1, 0, 0, 1]], bool)
    assert sorted(zip(*hard_negatives.best_of_rows(scores, allowed, 2))) == [(0, 1), (0, 2), (2, 1), (2, 4)]
    assert sorted(zip(*hard_negatives.best_of_rows(scores, allowed, 9))) == [(0, 0), (0, 1), (0, 2), (0, 4), (2, 1), (2, 4)]


def vectors():
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 0.2, 40).astype(np.float32).tolist(), i % 3) for i in range(200)]
    rows += [(200 + i, (np.array(rows[i * 10 % 60][1]) + draw.normal(0, 0.03 * (i % 7), 40)).astype(np.float32).tolist(), i % 4) for i in range(150)]
    rows += [(350 + i, rows[10][1], i % 2) for i in range(20)]
    nan, infinite = float("nan"), float("inf")
    rows += [(370, None, 1), (380, [nan] * 40, 1), (390, [None] * 40, 1), (400, [infinite] * 40, 1), (410, rows[0][1], None), (420, [0.0] * 40, 1), (430, [0.5], 2)]
    return rows


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 64)
    monkeypatch.setattr(hard_negatives, "SCORED", 4)
    rows = vectors()
    usable = {i: ([math.floor(256 * x) for x in v] + [0] * (40 - len(v)), label) for i, v, label in rows if i < 370 or i >= 420}
    expected = []
    for anchor in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(usable[anchor][0], v)), i) for i, (v, _) in usable.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scores if usable[i][1] == usable[anchor][1]][:5]:
            inside = [(s, i) for s, i in scores if usable[i][1] != usable[anchor][1] and 50 * -score <= 100 * -s <= 95 * -score]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(inside[:3], 1)]
    table = spark.createDataFrame([(*row, "x", 9) for row in rows], VECTORS)
    found = hard_negatives.hard_negatives(spark, table.union(table), "vec_id % 10 = 0")
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(spark, table.where("false"), "vec_id % 10 = 0").count() == 0


def test_positions_are_those_of_a_sort(spark, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK", 7)
    monkeypatch.setattr(radix, "DIGIT_BITS", 5)
    random.seed(6)
    for ids in ([*range(50)] * 2, [-(2**63), 2**63 - 1, 0, 5, -5, 5], [3], []):
        rows = [(random.randrange(-20, 20), i) for i in ids]
        table = spark.createDataFrame(rows, "score long, doc_id long")
        found = sorted(map(tuple, radix.radix_positions(spark, table, ["score", "doc_id"]).select("position", "score", "doc_id").collect()))
        assert found == [(place, *row) for place, row in enumerate(sorted(rows))]


def test_resampling_equals_a_plain_restatement(spark):
    random.seed(8)
    topics = [[f"w{n}" for n in range(start, start + 60)] for start in (0, 40, 500)]
    texts = [" ".join(random.choices(random.choice(topics), k=random.randrange(1, 90))) for _ in range(200)]
    texts += [None, "", "!? --", "É É é_É straße x " * 10, "Word's WORD'S\tword s " * 30, "long " * 100_000]
    target = [" ".join(random.choices(topics[0], k=200)), None, ""]
    words = [re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts + target]
    buckets = [[zlib.crc32(w.encode()) % 10_000 for w in each] for each in words]
    own, wanted = np.zeros(10_000), np.zeros(10_000)
    for i, each in enumerate(buckets):
        np.add.at(own if i < len(texts) else wanted, each, 1)
    gain = [math.floor(1000 * math.log((t + 1) * (own.sum() + 10_000) / ((s + 1) * (wanted.sum() + 10_000)))) for s, t in zip(own, wanted)]
    expected = {}
    for i, each in enumerate(buckets[: len(texts)]):
        weight = math.floor(sum(gain[b] for b in each) / len(each)) if each else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(each), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: rank for rank, i in enumerate(order[: len(order) // 10], 1)}
    docs, benchmark = documents(spark, texts), documents(spark, target)
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in importance.resample(spark, docs, benchmark).collect()}
    assert found == {i: (*row, ranks.get(i)) for i, row in expected.items()}
    assert importance.resample(spark, docs.where("false"), benchmark).count() == 0
    unnamed = docs.selectExpr("cast(null as long) doc_id", "text").union(docs.select("doc_id", "text"))
    assert importance.resample(spark, unnamed, benchmark.where("false")).where("rank IS NOT NULL").count() == len(order) // 10
