"""Document jobs against plain restatements, on small rows made up for the tests."""

import os
import pickle
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import minhash, mixing, packing, personal_data, quality, secrets
from orderlens.llm.queries import packed_sequences, tokenizer_definition
from orderlens.llm.shingles import Shingler

DOCS = "doc_id long, text string, source string, lang string, n_chars long, quality int, label string"


def documents(spark, texts, sources=None):
    """Rows with extra columns, whose names also occur inside the jobs."""
    rows = [(i, text, (sources or {}).get(i, "s"), "en", None, 7, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n, vocabulary=5000):
    random.seed(seed)
    return " ".join(f"w{random.randrange(vocabulary)}" for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 300)
    words = base.split()
    near = [" ".join(words[:k] + ["new"] + words[k + 1 :]) for k in (20, 150, 280)]
    far = " ".join(words[:150]) + " " + prose(2, 150)
    texts = [base, *near, far, base.upper(), None, "", " \t\n", "two words", "Two  words", prose(3, 30_000), "word " * 5000, "é É"]
    texts += [" ".join(words[:k] + ["other", "words"] + words[k + 2 :]) for k in range(5, 250, 7)]

    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = {r.doc_id: r for r in minhash.near_duplicates(spark, documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_shingles_are_sorted_and_distinct_and_no_words_are_remembered():
    shingler = Shingler(2)
    before = pickle.dumps(shingler)
    found = {text: shingler(text).tolist() for text in ("a b a b a", "b a b", "A\x0bB  a", "a", "a a a", " \n", "", None)}
    assert [len(each) for each in found.values()] == [2, 2, 2, 1, 1, 0, 0, 0]
    assert found["a b a b a"] == found["b a b"] == found["A\x0bB  a"] == sorted(found["b a b"])
    many = shingler(prose(4, 5000, 50))
    assert many.dtype == np.uint64 and (many[1:] > many[:-1]).all() and len(many) <= 2500
    assert pickle.dumps(shingler) == before


def test_near_duplicates_of_odd_tables(spark):
    empty = documents(spark, [])
    assert minhash.near_duplicates(spark, empty).count() == 0
    repeated = documents(spark, ["a b c d e f g"]).union(documents(spark, ["a b c d e f g"]))
    unnamed = repeated.withColumn("doc_id", F.lit(None).cast("long"))
    rows = minhash.near_duplicates(spark, repeated.union(unnamed)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [("0", "0", True)] * 2 + [("None", "None", True)] * 2


def test_packing_covers_every_token_once(spark):
    texts = [prose(i, n) for i, n in enumerate([1, 5, 40, 700, 700, 3000, 20])] + [None, "", "Ünï “codé” 東京 it's", "x" * 9000, "a<|endoftext|>b <|startoftext|> <|startoftext|>c\tD\r\ne <|ENDOFTEXT|> Dogs' DOG'S e\u0301. ẞ?! Σ'ΑΣ. H\u0331, \u0331 5th. a.. ..."]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 2"))
    definition = tokenizer_definition()
    rows = packing.pack_documents(spark, docs, definition).collect()

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    expected = []
    for doc_id, text in [*enumerate(texts), (2, texts[2])]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(part), struct.pack(f"<{len(part)}I", *part)))
    assert sorted((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in rows) == sorted(expected)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)
    assert packing.pack_documents(spark, docs.where("false"), definition).count() == 0


def test_ids_of_every_letter_before_punctuation_are_the_tokenizers_own():
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    texts = [f"a{letter}. {letter}'," for letter in map(chr, range(0x20000)) if letter.isalpha()]
    expected = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    found = packing.WordTokenizer(definition).encode(pa.array(texts))
    assert [text for text, a, b in zip(texts, found, expected) if a != b] == []


def test_letters_go_straight_to_the_model_with_the_tokenizers_own_ids(monkeypatch):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    letters = [letter for letter in map(chr, range(0x530)) if letter.isalpha() and letter != "İ"]
    words = ["".join(letters[(i * step) % len(letters)] for i in range(at, at + 5)) + "., !"[at % 4] for step in (1, 7, 89) for at in range(len(letters))]
    words += ["Plain", "plain", "ÉTÉ...", "ΣΑΣ", "Слово?!"]
    expected = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)]
    tokenizer = packing.WordTokenizer(definition)
    lines = []
    monkeypatch.setattr(tokenizer, "_learn_in_lines", lines.extend)
    assert tokenizer.encode(pa.array(words)) == expected
    assert not lines


def test_packed_sequences_have_checksums_of_their_ids(spark, sf001):
    rows = packed_sequences(spark, sf001).where("doc_id < 20").collect()
    packed = packing.pack_documents(spark, spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id < 20"), tokenizer_definition())
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in rows) == sorted((r.doc_id, r.piece, zlib.crc32(r.ids)) for r in packed.collect())


@pytest.mark.parametrize("counts", [{5: 1}, {3: 4, 4: 2, 9: 1}, {10: 3, 1: 2}, {7: 5, 2: 9, 6: 1}])
def test_fullest_combination_is_the_fullest(counts):
    chosen = packing.fullest_combination(counts, 10)
    sums = {max(counts)}
    for length, copies in counts.items():
        for _ in range(copies - (length == max(counts))):
            sums |= {s + length for s in sums if s + length <= 10}
    assert sum(chosen) == max(sums)
    assert all(chosen.count(length) <= counts[length] for length in chosen)


# The addresses, numbers and keys below are made up for the tests.
def test_personal_data_keeps_strict_spans_and_masks_them(spark):
    texts = [
        "a@b.example.com_c@d.example write to x.y@z@q.example",
        "é 10.0.0.256 and 10.0.0.25 and 1.2.3.4.5",
        "pay 4111 1111-1111 1111 or 4111111111111112, call +1 (555) 010-9999 now",
        None,
        "",
        "a" * 200_000 + "9" * 50_000,
        "nothing here",
    ]
    docs = documents(spark, texts)
    weights = personal_data.fit(docs)
    rows = {r.doc_id: r for r in personal_data.span_report(docs, weights).collect()}
    counts = [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())]
    assert counts == [(3, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 1)] + [(0, 0, 0, 0)] * 4
    assert "email:0:15,email:15:27" in rows[0].spans and "ip:17:26" in rows[1].spans
    masked = {r.doc_id: r.text for r in personal_data.redact(docs.select("doc_id", "text"), weights).collect()}
    assert masked[1] == "é 10.0.0.256 and <ip> and <ip>.5"
    assert masked[2].startswith("pay <card> or ") and masked[2].endswith("call <phone> now")
    assert [masked[i] for i in (3, 4, 5, 6)] == [texts[i] for i in (3, 4, 5, 6)]


def test_spans_of_long_tables_are_where_a_plain_search_finds_them(spark):
    random.seed(9)
    numbers = [random.choice(["10.1.2.3", "4111 1111 1111 1111", "é 7", "a@b.example", "+1 555 010 9999", "12"]) for _ in range(20_000)]
    text = "; ".join(numbers)
    row = personal_data.span_report(documents(spark, [text]), [-1.0] * 6).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(numbers.count(x) for x in ("a@b.example", "10.1.2.3", "4111 1111 1111 1111", "+1 555 010 9999"))
    kinds = {"10.1.2.3": "ip", "4111 1111 1111 1111": "card", "a@b.example": "email", "+1 555 010 9999": "phone"}
    expected, at = [], 0
    for number in numbers:
        if number in kinds:
            expected.append(f"{kinds[number]}:{at}:{at + len(number)}")
        at += len(number) + 2
    assert row.spans == ",".join(expected)
    masked = personal_data.redact(documents(spark, [text]).select("text"), [-1.0] * 6).first().text
    assert masked == "; ".join(f"<{kinds[x]}>" if x in kinds else x for x in numbers)


def test_secrets_are_live_only_with_few_owners(spark):
    own, copied = "9f8b3c6a43eb78aa99cbd7049c572391", "0b1c2d3e4f5061728394a5b6c7d8e9f0"
    key = "ghp_" + "aB3dE6gH9jK2mN5pQ8sT1vW4"
    texts = [f"token = '{own}'", *[f"Password: {copied} {key if i == 1 else ''}" for i in range(1, 6)], None, "", "token: short"]
    found = secrets.secret_report(spark, documents(spark, texts, {i: f"s{i}" for i in range(9)}))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].n_live for i in range(9)] == [2, 1, 0, 0, 0, 0, 0, 0, 0]
    assert [rows[i].n_assign for i in range(9)] == [1, 1, 1, 1, 1, 1, 0, 0, 0]
    assert [rows[i].n_hex for i in range(9)] == [1, 1, 1, 1, 1, 1, 0, 0, 0]
    assert "provider:" in rows[1].spans
    assert rows[0].spans == "assign:0:41,hex:9:41" and rows[7].spans == ""
    assert secrets.secret_report(spark, documents(spark, [])).count() == 0


def test_mix_meets_targets(spark):
    sizes = {"a": [5] * 200, "b": [1, 3] * 50, "c": [10] * 10, None: [7, 0, 400]}
    rows = [(i, source, size) for source, each in sizes.items() for i, size in enumerate(each)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, "size").collect()
    total = {source: sum(each) for source, each in sizes.items()}
    # Water-filling, step by step.
    weight, budget, target = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(total.values()), {}
    while True:
        level = (budget - sum(target.values())) / sum(w for s, w in weight.items() if s not in target)
        over = [s for s, w in weight.items() if s not in target and w * level > 2 * total[s]]
        if not over:
            break
        target |= {s: 2 * total[s] for s in over}
    target |= {s: w * level for s, w in weight.items() if s not in target}
    for source in sizes:
        own = [r for r in mixed if r.source == source]
        assert len(own) == len(sizes[source])
        assert own[0].target == pytest.approx(target[source]) and own[0].source_size == total[source]
        assert sum(r.taken for r in own) == pytest.approx(target[source], abs=1)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        assert all((r.taken >= r.size) == (r.finish_time <= 1) for r in own if r.size)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs, "size").collect()))
    assert mixing.mix_sources(docs.where("false"), "size").count() == 0
    assert {r.taken for r in mixing.mix_sources(docs.withColumn("size", F.lit(0).cast("long")), "size").collect()} == {0}


def test_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = quality.score_documents(docs, labels)
    judged = scored.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.95
    odd = documents(spark, [None, "", "é" * 100_000])
    assert all(0 <= r.score <= 1 for r in quality.score_documents(odd, labels).collect())
    assert {r.score for r in quality.score_documents(odd, labels.where("quality = 1")).collect()} == {1.0}
