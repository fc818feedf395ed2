"""Page and vector jobs against plain restatements, on small rows made up for the tests."""

import numpy as np

from orderlens.llm import embedding_duplicates, main_text, nearest_vectors, url_filter


def test_main_text_leaves_out_what_is_not_the_article():
    model = main_text.train()
    page = (
        "<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><header><a href='/'>Site</a></header>"
        "<nav><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul></nav><div class='cookie-banner'><p>We use cookies here.</p></div>"
        "<article><h1>Mills &amp; rivers</h1><p>The <b>mill</b> stood\n  by the river.<br>It was old.<p>So&nbsp;it was.</article>"
        "<aside class='sidebar'><p>Read this other story next.</p></aside><section id='comments'><div class='comment'><p>I liked it a lot.</p></div></section>"
        "<form><p>Join our letter.</p></form><footer>&copy; 2024</footer></body></html>"
    )
    assert main_text.extract(page, model) == "Mills & rivers The mill stood by the river. It was old. So it was."
    assert main_text.extract(None, model) == main_text.extract("", model) == ""
    assert main_text.extract("only words", model) == "only words"
    assert main_text.extract("<div>" * 5000 + "deep", model) in ("", "deep")
    assert main_text.extract("<article><p>" + "long text. " * 100_000, model).count("long") == 100_000


def test_main_text_of_pages_whose_head_is_left_open():
    model = main_text.train()
    head = "<html><head><meta charset='utf-8'><title>T</title><noscript><iframe src='/x'></iframe></noscript><script>var a = 1;</script>\n"
    article = "<article><h1>Mills</h1><p>The mill stood by the river.</p></article>"
    for between in ("<body>", "", "</head><body>"):
        assert main_text.extract(head + between + article, model) == "Mills The mill stood by the river."
    assert main_text.extract("<head><title>T</title>only words", model) == "only words"


def test_main_text_of_layouts_outside_of_the_training_pages():
    model = main_text.train()
    story = " ".join(["The old mill stood by the river for many years, and people came to see it."] * 3)
    start = "<html><body><nav><ul><li><a href='/a'>One</a></li></ul></nav><article><h1>Mills</h1>"
    for inside, expected in (
        (f"<p>{story}</p><section class='comments'><h3>Comments</h3><div class='comment'><p>I liked this a lot.</p></div></section>", f"Mills {story}"),
        (f"<nav>menu here</nav><p>{story}</p><div class=ad>Buy shoes now</div><p>It was old.</p>", f"Mills {story} It was old."),
        (f"<p>{story}</p><p><a href='/x'>Read the letters of the miller</a></p><p>It was old.</p>", f"Mills {story} Read the letters of the miller It was old."),
        (f"<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><p>{story}</p>", f"Mills So x=2 holds. {story}"),
    ):
        assert main_text.extract(start + inside + "</article><footer>Imprint</footer></body></html>", model) == expected
    columns = ["The mill stood by the river, and few passed it in winter.", "The miller told them how his father had moved the wheel."]
    assert main_text.extract("<body>" + "".join(f"<div>{column}</div>" for column in columns) + "</body>", model) == " ".join(columns)


def test_main_text_of_a_column_keeps_nulls_as_empty(spark):
    pages = spark.createDataFrame([(1, None), (2, "<article><p>Here it is.</p></article>")], "id int, html string")
    rows = pages.select("id", main_text.main_text(pages.html, main_text.train()).alias("text")).collect()
    assert [(r.id, r.text) for r in rows] == [(1, ""), (2, "Here it is.")]


def vectors():
    random = np.random.default_rng(1)
    rows = [(i, random.standard_normal(16).tolist(), i % 3) for i in range(300)]
    for i in range(300, 420):
        near = np.array(rows[i % 7][1]) + 0.12 * random.standard_normal(16)
        rows.append((i, near.tolist(), rows[i % 7][2] if i % 5 else None))
    rows += [(420 + i, rows[3][1], rows[3][2]) for i in range(9)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(500 + i, vector, 0) for i, vector in enumerate(odd)]


def test_vector_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 50)
    rows = vectors()
    usable = [r for r in rows if r[0] < 500]
    units = np.array([r[1] for r in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([-1 - r[0] if r[2] is None else r[2] for r in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(usable))
    for _ in usable:
        group = np.array([group[row].min() for row in linked])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(spark, table).collect()}
    assert [found[r[0]].n_links for r in usable] == (linked.sum(axis=1) - 1).tolist()
    assert [found[r[0]].component_id for r in usable] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(500, 505))
    assert embedding_duplicates.near_duplicate_vectors(spark, table.where("false")).count() == 0


def test_nearest_vectors_recall_and_ties(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {}
    for r in sorted(nearest_vectors.nearest_vectors(spark, table, table.where("vec_id % 10 = 0")).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    usable = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in rows if r[0] < 500}
    assert sorted(found) == [i for i in usable if i % 10 == 0]
    right = 0
    for query, answer in found.items():
        best = sorted((-round(float(usable[query] @ v), 12), i) for i, v in usable.items() if i != query)[:5]
        right += len({i for _, i in best} & set(answer))
    assert right >= 0.9 * 5 * len(found)
    assert found[420] == [3, 421, 422, 423, 424]
    few = table.where("vec_id < 3")
    assert nearest_vectors.nearest_vectors(spark, few, few).count() == 6
    assert nearest_vectors.nearest_vectors(spark, few.where("false"), few).count() == 0


def test_url_rules_win_over_the_model(spark):
    hosts = ["a.example.net/en/1", "x.net/?q=1", "Shop.Example.COM/de/5#t", "b.org/fr/2", "b.org/en/2", "net"]
    rows = [(i, f"https://{hosts[i % 6]}") for i in range(60)] + [(60, None), (61, ""), (62, "no scheme/net/"), (63, "http://a.net/" + "x" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(spark, pages, url_filter.STANDARD_RULES).collect()}
    assert [found[i].rule for i in range(6)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None]
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (found[2].host, found[2].path) == ("shop.example.com", "/de/5")
    assert all((found[i].host, found[i].path, found[i].rule) == ("", "", None) for i in (60, 61, 62))
    assert {r.verdict for r in found.values()} <= {"allow", "block"} and len(found) == 64
    unruled = url_filter.judge_urls(spark, pages, [])
    assert {r.verdict for r in unruled.collect()} == {"allow"}


def test_url_endings_are_counted_on_all_rows_and_copies_train_once(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 3)
    rows = [("http://a.net/", "a.net", "/", 1.0)] * 50 + [(f"http://b.org/fr/{i}", "b.org", f"/fr/{i}", 0.0) for i in range(2)]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, blocked double")
    assert url_filter.training_rows(labelled).count() == len({r[0] for r in rows})
    assert sorted(map(tuple, url_filter.suffix_counts(labelled).collect())) == [("net", 50.0, 50), ("org", 0.0, 2)]
    # The only training row has one label, but the table has both.
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 1)
    pages = labelled.select("url").union(spark.createDataFrame([("http://c.com/en/",)], "url string"))
    judged = url_filter.judge_urls(spark, pages, url_filter.STANDARD_RULES).collect()
    assert len(judged) == 53 and {r.verdict for r in judged} == {"allow", "block"}
