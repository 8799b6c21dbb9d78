"""Web archives, page text and the toxicity classifier, on small inputs made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from tallyloom.llm import site_style, toxicity, warc

PAGES = "page_id long, url string, html string"


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    bodies = ["x" * 100, "x" * 100, "x" * 99, "x" * 99, None, "", "\x1f\x08é" * 300, "é" * 50, "x" * 100]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}" if i else None, body) for i, body in enumerate(bodies)], PAGES)
    folder = f"file://{tmp_path}/warc"
    warc.write_warc(pages.repartition(3), folder)
    for split in (1 << 25, 300):
        rows = {int(r.record_id): r for r in warc.read_warc(spark, folder, split).collect()}
        assert sorted(rows) == list(range(len(bodies)))
        for i, body in enumerate(bodies):
            payload, row = (body or "").encode(), rows[i]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            first = bodies.index(body) if len(payload) >= 100 else i
            assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", str(first)))
            assert row.payload == (payload if first == i else None)
    empty = f"file://{tmp_path}/none"
    assert warc.read_warc(spark, empty).collect() == []


def test_archives_of_other_writers(spark, tmp_path):
    # A made-up archive with records of every kind and fields missing.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello"
    records = [
        (b"WARC-Type: warcinfo\r\nContent-Type: application/warc-fields", b"software: none\r\n"),
        (b"WARC-Type: request\r\nwarc-record-id: <urn:uuid:1>\r\nWARC-Target-URI: <http://a.example/>\r\nContent-Type: application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        (b"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI:http://a.example/\r\nContent-Type: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: sha1:ABC", page),
        (b"WARC-Type: metadata\r\nWARC-Refers-To: <urn:uuid:2>", b"a: b"),
        (b"WARC-Type: revisit\r\nWARC-Refers-To: <urn:uuid:2>\r\nWARC-Payload-Digest: sha1:ABC", b""),
        (b"X-Other: 1", b""),
    ]
    with open(tmp_path / "other.warc.gz", "wb") as out:
        for head, block in records:
            out.write(gzip.compress(b"WARC/1.0\r\n" + head + b"\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"))
    rows = warc.read_warc(spark, f"file://{tmp_path}").collect()
    assert {(r.record_type, r.record_id, r.target_uri, r.refers_to, r.payload_bytes, r.payload) for r in rows} == {
        ("warcinfo", None, None, None, 16, b"software: none\r\n"),
        ("request", "urn:uuid:1", "http://a.example/", None, 0, b""),
        ("response", "urn:uuid:2", "http://a.example/", None, 8, b"<p>Hello"),
        ("metadata", None, None, "urn:uuid:2", 4, b"a: b"),
        ("revisit", None, None, "urn:uuid:2", None, None),
        (None, None, None, None, 0, b""),
    }
    assert {r.payload_digest for r in rows if r.record_type == "revisit"} == {"sha1:ABC"}


def test_main_text_of_one_page():
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Title &amp; more</h1></header><p><b>One
    two<br>three<p>Four&nbsp;five<ul><li>six<li>seven</ul><form><input>Join</form><script>var t="</p>";</script>
    <aside>Ad</aside><section id="comments"><p>First!</p></section><p>last</article><footer>(c)</footer>"""
    assert site_style.main_text(site_style.Page(html)) == "Title & more\nOne two three\nFour five\nsix\nseven\nlast"
    assert site_style.main_text(site_style.Page(None)) == ""
    assert site_style.main_text(site_style.Page("<p>a<p>b")) == "a\nb"


def test_article_is_kept_inside_elements_named_for_something_else():
    text_of = lambda html: site_style.main_text(site_style.Page(html))
    long = "A long text that fills most of the page. " * 3
    assert text_of(f"<article><div class='elementor-widget-text-editor'><p>{long}</div></article><p>Short") == long.strip()
    assert text_of(f"<div class='content-sidebar-wrap'><main><p>One</main></div><p>{long}") == "One"
    assert text_of(f"<div class='widget'><article><p>One</article></div><div class='sidebar'>{long}</div>") == "One"
    assert text_of(f"<form id='page'><div class='social'><p>{long}</div><div class='share'>Share</div></form>") == long.strip()
    comments = f"<div id='comments'><article class='comment-body'><p>{long}</article></div>"
    assert text_of(f"<main><article><p>{long}{long}</article>{comments}</main>") == (long + long).strip()


def test_teasers_do_not_replace_the_story():
    text_of = lambda html: site_style.main_text(site_style.Page(html))
    story = [f"Paragraph {i} of a story that no article element marks." for i in range(5)]
    told = "".join(f"<p>{x}</p>" for x in story)
    teasers = "<article><h2>Teaser one</h2></article><article><p>Teaser two</article>"
    assert text_of(f"<body><div><h1>Title</h1>{told}</div>{teasers}") == "\n".join(["Title", *story])
    assert text_of(f"<body>{teasers}<div class='sidebar'><article>Teaser</article></div><section>{told}") == "\n".join(story)
    # Many short texts beside an article, such as answers of readers, are no story.
    answers = "".join(f"<div><div>Answer number {i}</div></div>" for i in range(100))
    assert text_of(f"<article>{told}</article>{answers}") == "\n".join(story)
    assert text_of(f"<main>{told}</main>{teasers}") == "\n".join(story)


def test_deeply_nested_pages():
    for page in ("<div>" * 20_000 + "deep", "<div>x" * 20_000, "<b>" * 20_000 + "</i>" * 20_000 + "deep", "<div><b>" * 10_000 + "<p>x</p>" * 10_000):
        began = time.perf_counter()
        site_style.main_text(site_style.Page(page), [{"path": 1, "shared": 1}])
        assert time.perf_counter() - began < 5


def test_headings_that_articles_share_are_kept(spark):
    rows = [(i, "https://weekly.example/", f"<article><h1>Weekly report</h1><p>Only in week {i}</p></article>") for i in range(2)]
    pages = spark.createDataFrame(rows, PAGES).withColumn("MAIN_TEXT", F.lit("replaced"))
    got = {r.page_id: r.main_text for r in site_style.extract_main_text(pages).collect()}
    assert got == {i: f"Weekly report\nOnly in week {i}" for i in range(2)}


def brute_force_texts(site: list[list[tuple[str, str]]]) -> list[str]:
    """Main texts of a site whose pages are lists of (path such as a/b, text), each path a chain of div elements."""
    def content(page, path):
        return sorted(text for own, text in page if f"{own}/".startswith(f"{path}/"))

    def entropy(values):
        n, counts = len(values), Counter(map(str, values)).values()
        return -sum(c / n * math.log(c / n) for c in counts) / math.log(n) if n > 1 else 1.0

    distinct = [page for i, page in enumerate(site) if page not in site[:i]]
    frame = {}
    for path in {"/".join(own.split("/")[: i + 1]) for page in site for own, _ in page for i in range(own.count("/") + 1)}:
        holding = [page for page in distinct if content(page, path)]
        contents = [content(page, path) for page in holding]
        below = lambda page: [own for own, _ in page if own.startswith(f"{path}/")]
        if 2 * len(holding) >= len(distinct) and max(entropy(contents), entropy([below(page) for page in holding])) < site_style.FRAME_IMPORTANCE:
            frame[path] = Counter(map(str, contents)).most_common(1)[0][0]
    texts = []
    for page in site:
        whole = sum(len(text) for _, text in page)
        small = lambda path: 2 * sum(map(len, content(page, path))) <= whole
        cut = {path for path, shared in frame.items() if str(content(page, path)) == shared and small(path)}
        texts.append("\n".join(text for own, text in page if not any(f"{own}/".startswith(f"{path}/") for path in cut)))
    return texts


def test_site_trees_against_brute_force(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for site in range(25):
        paths = ["a", "b/c", "b/d", "e/f/g", "e/h"]
        common = {path: " ".join(rng.choices("menu home about legal".split(), k=4)) for path in paths}
        pages = []
        for _ in range(rng.randint(1, 12)):
            own = lambda path: common[path] if rng.random() < {"a": 1, "b/c": 0.97, "e/h": 0.5}.get(path, 0) else " ".join(rng.choices("red green blue white".split(), k=rng.randint(3, 9)))
            pages.append([(path, own(path)) for path in paths if path != "b/d" or rng.random() < 0.9])
        pages += rng.choices(pages, k=rng.randint(0, 3))
        for page, text in zip(pages, brute_force_texts(pages), strict=True):
            html = "".join("".join(f"<div class='{x}'>" for x in path.split("/")) + words + "</div>" * (path.count("/") + 1) for path, words in page)
            expected[len(rows)] = text
            rows.append((len(rows), f"http://s{site}.example/", html))
    got = {r.page_id: r.main_text for r in site_style.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == expected
    assert any(len(text.split("\n")) < 4 for text in expected.values())


def test_frame_of_a_site_is_cut_from_its_pages(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choices("one two three four five six seven eight".split(), k=30))
    texts = [prose() for _ in range(30)]
    frame = "<div class='x1'><p>All pages say this</p></div>"
    rows = [(i, f"https://site.example/{i}", f"<body>{frame}<div class='x2'><p>{text}</p></div>") for i, text in enumerate(texts)]
    rows += [(100, "https://small.example/", f"<body>{frame}"), (101, None, None), (101, None, None)]
    got = site_style.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.main_text for r in got} == dict(enumerate(texts)) | {100: "All pages say this", 101: ""}
    assert len(got) == len(rows)
    assert site_style.extract_main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_copies_of_a_page_do_not_make_its_content_a_frame(spark):
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    listed = "<ul><li>first</li><li>second</li></ul>"
    bodies = [f"<article><p>{prose(0)}</p>{listed}</article>"] * 45
    bodies += [f"<article><p>{prose(i)}</p>{listed.replace('first', f'item {i}') if i <= 5 else ''}</article>" for i in range(1, 56)]
    rows = [(i, "https://copies.example/", body) for i, body in enumerate(bodies)]
    got = {r.page_id: r.main_text for r in site_style.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == f"{prose(0)}\nfirst\nsecond" for i in range(45))
    assert got[45] == f"{prose(1)}\nitem 1\nsecond" and got[99] == prose(55)


def test_frame_of_a_small_site_is_cut(spark):
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    page = lambda text: f"<div class='x1'><p>Home</p></div><div class='x2'><p>{text}</p></div><div class='x3'>About us</div>"
    bodies = [page(prose(0))] * 5 + [page(prose(1))]
    rows = [(i, "https://two.example/", body) for i, body in enumerate(bodies)]
    rows += [(10 + i, "https://versions.example/", f"<div><p>{prose(9)}</p></div><h6>Read {i} times</h6>") for i in range(2)]
    got = {r.page_id: r.main_text for r in site_style.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: prose(i // 5) for i in range(6)} | {10 + i: f"{prose(9)}\nRead {i} times" for i in range(2)}


def test_classifier_on_held_out_texts(spark):
    # Made-up words; those that start with "grum" stand for insults.
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeiklnorst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(5, 80))
        if toxic := int(i % 6 == 0):
            text[rng.randrange(len(text))] = "grum" + rng.choice(words)
        rows.append((i, " ".join(text), rng.choice(["en", "de", None]), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network = toxicity.fit_toxicity(table.drop("toxic"), table.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id % 5 = 0"), network).collect()
    right = sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert right >= 0.95 * len(scored)
    odd = spark.createDataFrame([(None, None), ("", "xx")], "text string, lang string")
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_toxicity(odd, network).collect())


def test_sample_of_labelled_texts_is_bounded_and_balanced(spark):
    documents = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang")
    documents = documents.unionByName(documents.where("doc_id < 50"))
    labels = spark.range(2000).selectExpr("id as doc_id", "if(id % 10 = 0, 1, if(id % 10 = 1, null, 0)) as toxic")
    rows = toxicity.labelled_sample(documents, labels, 200).collect()
    assert [sum(r.label == value for r in rows) for value in (0, 1)] == [100, 100]
    assert all((int(r.text[5:]) % 10 == 0) == bool(r.label) for r in rows)
    assert len({r.text for r in rows}) == 200
    assert len(toxicity.labelled_sample(documents, labels, 10_000).collect()) == 1800
    assert toxicity.labelled_sample(documents, labels.limit(0), 200).collect() == []


def test_long_texts_are_passed_over_in_the_sample(spark):
    documents = spark.range(100).selectExpr("id as doc_id", "repeat('word ', if(id < 90, 2, 1000)) as text", "'en' as lang")
    labels = spark.range(100).selectExpr("id as doc_id", "id % 2 as toxic")
    rows = toxicity.labelled_sample(documents, labels, 200, sample_chars=1000).collect()
    assert len(rows) == 90 and sum(len(r.text) for r in rows) == 900


def test_labels_from_which_nothing_can_be_learned(spark):
    documents = spark.createDataFrame([(i, text, "en") for i, text in enumerate(["one two", "one two", "", None, "three"])], "doc_id long, text string, lang string")
    for labels, toxic in (([], False), ([(0, 0), (1, 0), (4, 0)], False), ([(0, 1), (0, 1), (9, 0)], True)):
        network = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        rows = toxicity.score_toxicity(documents, network).collect()
        assert len({r.toxicity for r in rows}) == 1 and all(0 <= r.toxicity <= 1 and r.is_toxic == toxic for r in rows)
    few = toxicity.fit_toxicity(documents, spark.createDataFrame([(0, 1), (4, 0)], "doc_id long, toxic int"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(documents, few).collect())


def test_every_labelled_text_takes_part_in_the_fit(spark):
    documents = spark.range(9000).selectExpr("id as doc_id", "concat('text ', id % 50) as text", "'en' as lang")
    labels = spark.range(9000).selectExpr("id as doc_id", "int(id % 5 = 0) as toxic")
    rest = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).count()
    assert toxicity.fit_toxicity(documents, labels).texts == 9000 - rest


def test_thresholds_from_scores_of_exactly_0_and_1(spark, monkeypatch):
    documents = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'bad', 'good') as text", "'en' as lang")
    labels = spark.range(400).selectExpr("id as doc_id", "int(id % 2 = 0) as toxic")
    monkeypatch.setattr(toxicity, "toxicity_score", lambda network, text: F.when(text == "bad", 1.0).otherwise(0.0))
    assert toxicity.fit_toxicity(documents, labels).thresholds == {None: 0.5, "en": 0.5}
