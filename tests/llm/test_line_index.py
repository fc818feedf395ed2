"""Repeated lines against plain restatements, on small rows made up for the tests."""

import random

import numpy as np
import pytest

from orderlens.llm import line_index
from orderlens.llm.cuckoo import CuckooFilter
from tests.llm.test_documents import documents

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain(texts):
    """doc_id -> (text, lines, dropped lines)"""
    held = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    result = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(held[key(x)]) >= 3 and max(held[key(x)]) != i)]
        result[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def rows(frame):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in frame.collect()}


def sample():
    random.seed(4)
    lines = [f"This line of text is number {n} of many" for n in range(40)] + ["short line", "", "é" * 19, "é" * 20, "É" * 20, "x" * 19 + " ", " " + "y" * 19]
    texts = ["\n".join(random.choice([str.upper, str, "\t{} \r".format])(random.choice(lines)) for _ in range(random.randrange(1, 12))) for _ in range(60)]
    everywhere = "All rights reserved by the people who wrote this"
    return [f"{text}\n{everywhere}\n{everywhere.lower()}" for text in texts] + [None, "", "\n\n", "z " * 100_000]


@pytest.mark.parametrize("sizes", [(200_000, 1_000_000), (5, 20)])
def test_repeated_lines_equal_a_plain_restatement(spark, monkeypatch, sizes):
    monkeypatch.setattr(line_index, "SHARD_KEYS", sizes[0])
    monkeypatch.setattr(line_index, "TASK_LINES", sizes[1])
    texts = sample()
    assert rows(line_index.drop_repeated_lines(spark, documents(spark, texts))) == plain(dict(enumerate(texts)))


def test_documents_can_leave_the_index_again(spark):
    texts = sample()
    docs = documents(spark, texts)
    first, later = docs.where("doc_id < 40"), docs.where("doc_id >= 40")
    index = line_index.add_documents(spark, line_index.index_lines(spark, first), later)
    assert rows(line_index.drop_repeated_lines(spark, docs, index)) == plain(dict(enumerate(texts)))
    again = line_index.add_documents(spark, index, first)
    assert sorted(map(tuple, again.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    for gone in ("doc_id >= 40", "doc_id % 3 = 0"):
        left = docs.where(f"NOT ({gone})")
        reduced = line_index.remove_documents(spark, index, docs.where(gone))
        expected = plain({r.doc_id: r.text for r in left.collect()})
        assert rows(line_index.drop_repeated_lines(spark, left, reduced)) == expected


def test_odd_tables(spark):
    line = "The same line of text in all of them"
    docs = documents(spark, [line] * 3)
    repeated = docs.union(docs).union(docs.selectExpr("cast(null as long)", *docs.columns[1:]))
    found = sorted((str(r.doc_id), r.n_dropped) for r in line_index.drop_repeated_lines(spark, repeated).collect())
    assert found == [("0", 1)] * 2 + [("1", 1)] * 2 + [("2", 0)] * 2 + [("None", 0)] * 3
    twice = documents(spark, [line] * 2)
    assert {r.n_dropped for r in line_index.drop_repeated_lines(spark, twice.union(twice)).collect()} == {0}
    assert line_index.drop_repeated_lines(spark, docs.where("false")).count() == 0


def test_cuckoo_filter_keeps_members_and_forgets_removed_ones():
    hashes = np.random.default_rng(1).integers(0, 2**63, 60_000, dtype=np.uint64)
    members, others = hashes[:30_000], hashes[30_000:]
    cuckoo = CuckooFilter.sized_for(len(members))
    cuckoo.insert(members[:20_000])
    cuckoo.insert(members[20_000:])
    assert cuckoo.contains(members).all() and cuckoo.contains(others).mean() < 0.001
    cuckoo.remove(members[:10_000])
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert cuckoo.contains(members[10_000:]).all() and cuckoo.contains(members[:10_000]).mean() < 0.001
    full = CuckooFilter.sized_for(100)
    full.insert(members)
    assert full.contains(hashes).all()
