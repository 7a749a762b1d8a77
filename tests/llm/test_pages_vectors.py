"""Page, URL and vector operators, and the pipeline, on small made-up rows."""

import random

import numpy as np
import pytest

from propsift.llm import neighbours, urls, wrappers

PAGE = """<html><head><title>t</title></head><body class="nav-open"><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><div id=content><h1>Big &amp; small</h1><p>First <b>bo</b>ld<p>Second
  line</p><!-- no --><script>var a="<p>x</p>";</script></div><section class="comments"><p>First!</p></section>
<form><input name=q>Search</form><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_article_text_leaves_out_what_surrounds_it(spark):
    rows = [(1, "https://a.example/x", PAGE), (2, "https://a.example/y", PAGE.replace("Second", "Other")), (3, None, PAGE), (4, "https://b.example/", None), (5, "x", "")]
    found = wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Big & small First bold Second line"
    assert {r.page_id: r.text for r in found} == {1: text, 2: text.replace("Second", "Other"), 3: text, 4: "", 5: ""}


def test_alignment_finds_repeated_and_optional_groups():
    page = lambda *slots: wrappers.Wrapper.of_page([(f"body {s}", "text") for s in slots])
    wrapper = page("h1", "p", "p", "p")
    wrapper.align(page("h1", "img", "p"))
    assert wrapper.expression() == "body h1 ; body img? ; body p+"


def test_hosts_paths_and_rules(spark):
    rows = [
        ("https://WWW.Example.com/de/1?x#y", "www.example.com", "/de/1", "example.com/de/"),
        ("http://example.net/en/a", "example.net", "/en/a", "example.net/en/"),
        ("http://badexample.net/en/a", "badexample.net", "/en/a", "net/"),
        ("http://a.org/fr/", "a.org", "/fr/", "org/fr/"),
        ("http://a.org?q=/fr/", "a.org", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ]
    frame = spark.createDataFrame([(r[0],) for r in rows], "url string")
    host, path = urls.host_and_path(frame.url)
    found = frame.select(host.alias("h"), path.alias("p")).select("h", "p", urls.ruled(urls.F.col("h"), urls.F.col("p"), urls.RULES)["rule"].alias("r"))
    assert [tuple(r) for r in found.collect()] == [r[1:] for r in rows]


def test_templates_with_mostly_bad_labels_are_rejected(spark):
    rows = [("a.example", f"/{part}/{i}") for part in ("spam", "news") for i in range(40)]
    pages = spark.createDataFrame(rows, "host string, path string")
    labelled = spark.createDataFrame([(h, p, int("spam" in p)) for h, p in rows[::2]], "host string, path string, bad int")
    found = urls.judge_urls(pages, labelled).select("template", "learned").distinct().collect()
    assert {tuple(r) for r in found} == {("/spam/*", "block"), ("/news/*", "allow")}


def test_templates_without_labels_follow_agreeing_branches(spark):
    parts = {"pills/red": 1, "pills/blue": 1, "pills/new": None, "news/uk": 0, "news/fr": 1, "news/new": None, "alone/a": 1, "alone/b": None}
    rows = [("a.example", f"/{part}/{i}", bad) for part, bad in parts.items() for i in range(30)]
    pages = spark.createDataFrame(rows, "host string, path string, bad int")
    found = urls.judge_urls(pages, pages.where("bad is not null")).select("template", "bad_share", "learned").distinct().collect()
    shares = {r.template: r.bad_share for r in found}
    assert shares["/pills/new/*"] == pytest.approx((60 + 2) / (60 + 4))
    assert shares["/news/new/*"] == shares["/alone/b/*"] == 0.5
    assert {r.template for r in found if r.learned == "block"} == {f"/{p}/*" for p, bad in parts.items() if bad} | {"/pills/new/*"}


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 16)
    monkeypatch.setattr(neighbours, "LANE_BLOCKS", 2)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)).astype(np.float32)
    vectors[100:150] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [None] + [1.0] * 11), (304, [])]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<float>").repartition(4)
    found = neighbours.nearest(frame, frame.where("id % 10 = 0"), 5).collect()
    exact = vectors.astype(float)
    length = np.sqrt((exact * exact).sum(axis=1))
    expected = []
    for q in range(0, 300, 10):
        score = (exact * exact[q]).sum(axis=1) / (length * length[q])
        score[q] = -2
        expected += [(q, rank + 1, int(i)) for rank, i in enumerate(np.lexsort((np.arange(300), -score))[:5])]
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == expected


def test_pipeline_stages_keep_columns_and_clean_rows(spark, tmp_path):
    """Texts and insults are made up for the test."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    texts = [text(60) + (" you idiot" if i % 4 == 0 else "") for i in range(200)]
    item = text(20)
    texts += [texts[1], texts[2] + " more", text(9) + " " + item, None, ""]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, row int")
    docs = docs.unionByName(docs.where("doc_id = 5"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "int(text like '%idiot%') as toxic").where("doc_id < 150").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    clean = {i for i in range(200) if i % 4}
    assert len(ids) == len(set(ids)) and set(ids) <= clean and len(ids) > 0.9 * len(clean)


def test_one_copy_of_every_text_stays_under_null_and_equal_ids(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(40)) for _ in range(12)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, texts[0]), (9, texts[8] + " more")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_text_of_the_mix_meets_the_targets(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(9)
    texts = {i: "".join(f"{i}w{k}" + rng.choice([" ", "\n", "  "]) for k in range(rng.randint(1, 300))) for i in range(300)}
    docs = spark.createDataFrame([(i, t, "abc"[max(0, i % 10 - 7)], len(t)) for i, t in texts.items()], "doc_id long, text string, source string, n_chars long")
    found = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    words = dict.fromkeys("abc", 0)
    for r in found:
        own, given = texts[r.doc_id].split(), r.text.split()
        words[r.source] += len(given)
        copies = len(given) // len(own)
        passage = given[copies * len(own) :]
        start = own.index(passage[0]) if passage else 0
        assert given == own * copies + own[start : start + len(passage)]
        assert len(given) == r.taken and r.n_chars == len(r.text)
    targets = {r.source: r.target for r in corpus_pipeline.mix_sources(docs).collect()}
    assert all(abs(words[s] - targets[s]) <= 40 for s in words), (words, targets)


def article_texts(pages):
    known = wrappers.Wrapper.of_page(wrappers.text_slots(pages[0]))
    for page in pages[1:]:
        known.align(wrappers.Wrapper.of_page(wrappers.text_slots(page)))
    return [wrappers.article_text(p, known.main_element(), known.around(), known.notices()) for p in pages]


@pytest.mark.parametrize("attribute", ['style="overflow:hidden"', 'aria-hidden="false"', 'data-hidden="0"'])
def test_only_the_hidden_attribute_hides(attribute):
    page = "<body><article {}><h1>Title</h1><p>Text</p></article><p>Rest</p></body>"
    assert article_texts([page.format(attribute)]) == ["Title Text"]
    assert article_texts([page.format("hidden")]) == ["Rest"]


BANNER_PAGES = [
    f"<body><div class=c1>Read us every day.</div>{'<div class=flag>New</div>' * bool(i % 3)}<div class=c2><h1>Title {i}</h1><p>{'Text ' * 9}{i}</div></body>"
    for i in range(8)
]


def test_a_text_that_every_page_repeats_is_no_article():
    assert article_texts(BANNER_PAGES) == [f"Title {i} " + "Text " * 9 + str(i) for i in range(8)]


def test_constant_texts_are_found_by_aligning(monkeypatch):
    """Slots that are only listed one after another tell nothing about the host."""
    monkeypatch.setattr(wrappers.Wrapper, "align", lambda self, other: self.slots.extend(other.slots))
    assert all("Read us" in text for text in article_texts(BANNER_PAGES))


def test_pages_that_copy_each_other_keep_their_text():
    page = "<body><div class=a><h1>Title</h1><div class=b>Some text.</div></div></body>"
    assert article_texts([page] * 9) == ["Title Some text."] * 9


def test_articles_in_elements_of_their_own_outweigh_a_shared_line(monkeypatch):
    monkeypatch.setattr(wrappers, "MOST_SLOTS", 20)
    name = lambda i: chr(97 + i // 26) + chr(97 + i % 26)
    pages = [f"<body><div class=by>By us</div><article id={name(i)}><h2>T{i}</h2><p>{'long text ' * 9}{i}</article></body>" for i in range(60)]
    assert all(f"long text {i}" in text for i, text in enumerate(article_texts(pages)))


@pytest.mark.parametrize("layout", ["div class='content no-sidebar'", "div class='elementor-widget'", "form id=aspnetForm"])
def test_layout_around_the_article_is_no_sidebar(layout):
    page = "<body><nav>Home</nav><{}><h1>Title {}</h1><p>{}</p><div class=sidebar>Other</div></{}></body>"
    pages = [page.format(layout, i, "text " * 20, layout.split()[0]) for i in range(3)]
    assert article_texts(pages) == [f"Title {i} " + ("text " * 20).strip() for i in range(3)]


def test_comments_longer_than_the_article_stay_out():
    page = f"<body><article><header class=article-header><h1>T</h1></header><p>{'Text ' * 5}</article><div class=comments>{'Nice. ' * 9}</div></body>"
    assert article_texts([page, page]) == ["T Text Text Text Text Text"] * 2
