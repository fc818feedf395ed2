"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm.queries import tokenizer_definition
from tests.llm.test_documents import documents, prose


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = prose(1, 300, 10**6).split()

    def changed(n):
        """Each changed word replaces five of the 296 shingles."""
        return " ".join(f"new{i}" if i % 40 == 20 and i < 40 * n else word for i, word in enumerate(words))

    # Similarities to the first: 271/321 = 0.84, 266/326 = 0.82 and 261/331 = 0.79.
    texts = [" ".join(words), changed(5), changed(6), prose(2, 300)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 3]
    apart = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [texts[0], changed(7)]), "")
    assert apart.count() == 2


def corpus(spark, folder):
    """Tables of made-up texts: ids 0-59 are prose, 60-79 copies of the first, 100-159 junk."""
    random.seed(12)
    words = "the old mill stood by river and people came to see it when harvest was in village teacher letters father moved wheel winter".split()

    def story(i):
        return " ".join(" ".join(random.choices(words, k=9)).capitalize() + "." for _ in range(12)) + f" Write to reader{i}@post.example or call +1 555 010 {1000 + i}."

    good = [story(i) for i in range(60)]
    texts = {i: text for i, text in enumerate(good)} | {60 + i: good[i] + " End." for i in range(20)}
    texts |= {100 + i: " ".join(random.choices(["$$$", "click", "FREE!!!", "xx", "win", "###"], k=80)) for i in range(60)}
    rows = [(i, text, "en", f"s{i % 3}" if i < 160 else None, len(text), "x") for i, text in texts.items()] + [(200, None, None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_one_by_one(spark, tmp_path):
    docs, folder = corpus(spark, tmp_path), str(tmp_path)
    kept = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert kept.columns == corpus_pipeline.COLUMNS and {r.doc_id for r in kept.collect()} - {200} == set(range(80))
    alone = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 80"), folder)
    assert sorted(r.doc_id for r in alone.collect()) == list(range(60))
    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert len(masked) == docs.count() and masked[3].text.endswith("Write to <email> or call <phone>.") and masked[3].n_chars == len(masked[3].text)
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    words = mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n"))
    sizes = {r.source: r.n for r in words.collect()}
    # Weights 3, 1 and 2 share 1.5 times all words, and no source is used more than twice.
    assert sizes["s0"] > sizes["s2"] > sizes["s1"] and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_whole_pipeline(spark, tmp_path):
    from tokenizers import Tokenizer

    corpus(spark, tmp_path)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= {*range(60), 200} and len({p.doc_id for p in pieces}) > 40
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    text = " ".join(tokenizer.decode(np.frombuffer(p.ids, "<u4")[:-1].tolist()) for p in pieces)
    assert "post" not in text and "555" not in text and "email" in text
