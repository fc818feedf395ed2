"""Candidate pairs of signatures made up for the tests."""

import pytest

from orderlens.llm import minhash
from tests.llm.test_documents import documents, prose


def test_a_pair_at_the_threshold_may_agree_in_far_fewer_coordinates(spark):
    # Of 512 coordinates 435 are expected to agree, with a standard deviation of 8.
    rows = [(1, 1, bytes(512)), (2, 2, bytes(405) + b"x" * 107), (3, 3, bytes(380) + b"y" * 132)]
    signed = spark.createDataFrame([(a, b, bytearray(c)) for a, b, c in rows], "doc_id long, part long, signature binary")
    assert [tuple(r) for r in minhash.candidate_pairs(signed, 0.85).distinct().collect()] == [(1, 2)]


def test_stored_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 64)
    words = prose(1, 300, 10**6).split()

    def copy(i):
        """Two copies share between 0.7 and 0.97 of their shingles."""
        return " ".join(f"new{i}" if (k + i) % (60 + 17 * (i % 7)) == 0 else word for k, word in enumerate(words))

    stored = {}
    for size in (200, 400):
        counts = []

        def counted(spark, docs, pairs, percent, confirm=minhash.confirm_pairs, counts=counts):
            counts.append(pairs.count())
            return confirm(spark, docs, pairs, percent)

        with monkeypatch.context() as patched:
            patched.setattr(minhash, "confirm_pairs", counted)
            rows = minhash.near_duplicates(spark, documents(spark, [copy(i) for i in range(size)]), 80, 64).collect()
        assert {r.component_id for r in rows} == {0}
        stored[size] = sum(counts)
    assert stored[400] == pytest.approx(2 * stored[200], rel=0.35)
