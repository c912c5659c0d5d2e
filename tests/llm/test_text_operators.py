"""Personal data, licences, page texts and benchmark leaks against plain statements of the rules."""

from __future__ import annotations

import re

from table_folders import data_dir

from salesflow.llm.decontamination import benchmark_leaks, without_leaks
from salesflow.llm.licence_scan import NOTICES, PHRASES, licence_scan
from salesflow.llm.page_text import main_text, page_texts
from salesflow.llm.personal_data import passes_luhn, passes_mod97, personal_data, personal_data_digest, personal_spans

DOCS = "doc_id long, text string, words int, at string"


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m)]


def test_personal_spans_of_odd_texts():
    # made up for the test
    texts = [
        "a@b@c.d.e, x@y a.b+c@d-e.f_g@h.i @j.k", "1.2.3.4.5 300.1.1.1 1.2.3.256 0001.2.3.4 v1.2.3", "4111 1111-1111 1111 4111111111111112",
        "+1 (499) 555-6503 +12 +4 4 4 4 4 4 4 4. ++33123456789", "é@é.é ünï@cod.e 😀 q@r.st", "@" * 50 + "1." * 50, "", "9" * 4000 + ".1.2.3",
    ]
    for text in texts:
        assert [tuple(s[:3]) for s in personal_spans(text) if s.kind in ("email", "ip", "card", "phone")] == plain_spans(text), text[:60]
    assert personal_spans("x" * 300_000 + "1" * 300_000 + " a" * 100_000) == []  # long runs stay quick


def test_context_and_checksums_decide_on_other_numbers():
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765431")
    kinds = lambda text: [s.kind for s in personal_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("passport 12345678 was shown") == ["id_number"]
    assert kinds("see 12345678 there") == kinds("passport order invoice 12345678") == []


def test_personal_data_of_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    for r in docs.collect():
        spans = [(s.kind, s.start, s.end) for s in got[r.doc_id].found if s.kind in ("email", "ip", "card", "phone")]
        assert spans == plain_spans(r.text or "")
    odd = spark.createDataFrame([(1, None, 1, ""), (None, "a@b.c", 1, ""), (1, None, 1, "")], DOCS)
    digest = sorted(personal_data_digest(personal_data(odd)).collect(), key=lambda r: r.n_email)
    assert [(r.doc_id, r.n_email, r.spans) for r in digest] == [(1, 0, ""), (1, 0, ""), (None, 1, "email:0:5")]


def plain_licences(text: str) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_licences(spark):
    notice = next(iter(NOTICES))
    cut = " ".join(w for i, w in enumerate(notice.split()) if i != 20)
    # made up for the test
    rows = [
        (1, "Released under the MIT License. Apache License, Version 2.0! under the mit license"), (2, None), (2, None), (3, ""), (None, "CC-BY-NC cc by nc"),
        (4, f"some code {cut} and more"), (5, "under the"), (6, "under the mit " * 3 + "license"), (7, "ÀÉ 日本 under-the_MIT license " * 9000), (8, notice[:60]),
    ]
    got = licence_scan(spark.createDataFrame([(*r, 1, "") for r in rows], DOCS)).collect()
    values = lambda r: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
    assert sorted(map(str, ((r.doc_id, *values(r)) for r in got))) == sorted(map(str, ((i, *plain_licences(t)) for i, t in rows)))
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].labels == "mit" and 0.6 <= by_id[4].score < 1 and by_id[8].labels == ""
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert {r.doc_id: values(r) for r in licence_scan(docs).collect()} == {r.doc_id: plain_licences(r.text) for r in docs.collect()}


def test_notices_of_other_licences(spark):
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    # made up for the test
    texts = {
        by.format(""): "cc-by", by.format("-ShareAlike"): "cc-by-sa", by.format("-NonCommercial"): "cc-by-nc", by.format("-NoDerivatives"): "cc-by-nd",
        by.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa", by.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        by.format("-NonCommercial").replace("4.0", "3.0"): "cc-by-nc",
        "It is not under the GNU General Public License": "", "It is not licensed under the GNU General Public License": "",
        "Read about the GNU General Public License": "", "licensed under the GNU Lesser General Public License": "lgpl",
        "It is licensed under the GNU General Public License, not the Lesser one": "gpl",
    }
    got = licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(texts.values()))


def test_each_notice_gets_its_own_label_only(spark):
    # every notice inside a made-up text, as it is, and with a word put in and one left out
    def worn(notice: str) -> str:
        words = notice.split()
        return " ".join([*words[:2], "hereby", *words[2:-1]])

    rows = [(i, f"Some words before. {text} And some after.") for i, n in enumerate(NOTICES) for text in (n, worn(n) if len(n.split()) > 15 else n)]
    got = licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.labels) for r in got} == set(enumerate(NOTICES.values()))


def test_main_text():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <nav><ul><li><a href="/x">menu</a></ul></nav><header>Site</header><!-- <p>no</p> --><div class="ad">buy</div>
    <article><header><h1>A &amp; B</h1></header><p>one<b>two</b>&nbsp; three<br>four<p>five
    six<script>if (a < b) x("<p>");</script><div class="share-buttons">share</div><div hidden>no</div><form>mail</form>
    <section id="comments"><p>first!</p></section><p title="a > b">1 < 2 &lt;end&gt;</article><aside>more</aside><footer>&copy;</footer>"""
    assert main_text(page) == "A & B onetwo three four five six 1 < 2 <end>"
    assert main_text("<p>a</p><div>b") == "a b" and main_text("plain &eacute; text") == "plain é text"
    assert main_text("") == main_text("<article></article><p>beside") == ""
    assert main_text("<div>" * 3000 + "deep" + "<b>" * 3000) == "deep"


def test_wrappers_and_sections_stay():
    story = "<p>A story that goes on for a while</p>"
    for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
        for tag in ("<form id=f>", '<div class="layout sidebar-right">', '<form><div class="has-x nav-left">'):
            assert main_text(f"<body>{tag}<nav>menu</nav>{inner}<div class=sidebar>more</div></body>") == "A story that goes on for a while"
    page = '<article><section id="related-work"><h2 id="search-methods">Search</h2>a</section><h2 id="notice">b</h2><div class="related">c</div><section id="comments">d</section></article>'
    assert main_text(page) == "Search a b"
    assert main_text("<body><p>short story here</p><div id=comments>first! second! third! fourth!</div>") == "short story here"


def test_template_elements_are_removed(spark):
    promo = "<div><p>Read our paper</p></div>"
    pages = [(i, f"http://a.example/{i}", f"<body>{promo}<div><p>story {i}</p></div></body>") for i in range(6)]
    pages += [(10 + i, f"http://b.example/{i}", f"<body>{promo}<p>other</p></body>") for i in range(9)]  # copies of one page
    pages += [(20, None, promo), (21, "http://a.example/x", None), (21, "http://a.example/x", None), (None, "no address", f"<article>{promo}</article>")]
    got = page_texts(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, text int")).collect()
    texts = sorted((r.page_id if r.page_id is not None else -1, r.text, r.n_chars) for r in got)
    want = [(-1, "Read our paper", 14), *((i, f"story {i}", 7) for i in range(6)), *((10 + i, "Read our paper other", 20) for i in range(9)), (20, "Read our paper", 14), (21, "", 0), (21, "", 0)]
    assert texts == want
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_passages_shared_by_articles_stay(spark):
    box, body = "<div>a boxed passage</div>", f"<div class=body>{'the whole report ' * 9}</div>"
    pages = [(i, f"http://a.example/{i}", f"<article><p>story {i}</p>{box if i < 5 else ''}</article>") for i in range(60)]
    pages += [(100 + i, f"http://b.example/{i}", f"<article><h1>{i}</h1>{body}</article>") for i in range(6)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(("boxed" in got[i]) == (i < 5) for i in range(60)) and all("report" in got[100 + i] for i in range(6))


QUESTION = "When the train left at noon, Maria Lopez carried 12 apples for 3 miles and gave Maria Lopez the rest of them"


def test_reworded_questions_leak(spark):
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (4, "seven plain words stand here in line"), (1, QUESTION)], "item_id long, text string")
    changed = QUESTION.replace("Maria", "Peter").replace("12", "1,250").replace("miles", "km")
    # made up for the test
    rows = [
        (1, QUESTION), (2, f"Intro text. {changed}. And so on."), (3, changed.replace("gave Peter", "gave Anna").replace("carried 1,250", "carried")),
        (4, "When the train left at noon nobody carried any apples to anyone else today"), (5, None), (6, ""), (None, f"x {QUESTION}"), (2, "clean text under a used id"),
        (7, "well seven plain words stand here in line now"), (8, "seven plain words stand elsewhere in line"), (1, QUESTION), (9, "filler words " * 40_000 + QUESTION),
    ]
    docs = spark.createDataFrame([(*r, 1, "") for r in rows], DOCS)
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (None, 1), (7, 4), (9, 1)}
    kept = [(r.doc_id, r.text) for r in without_leaks(docs, items).collect()]
    assert sorted(i for i, _ in kept) == [2, 3, 4, 5, 6, 8] and kept[0] and len(docs.columns) == 4
    assert benchmark_leaks(docs, items.limit(0)).count() == benchmark_leaks(docs.limit(0), items).count() == 0


def leaks(spark, docs: list[str], items: list[str]) -> set[tuple[int, int]]:
    """Numbers of the documents and items that match."""
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}


def test_questions_with_parallel_clauses_leak(spark):
    # made up for the test
    clauses = "Together Ann has 3 apples and Bob has 4 apples and Cid has 5 apples, how many apples do they have"
    sums = "What is 12 times 7 and what is left"
    other = clauses.replace("Ann", "Eve").replace("3", "8")
    docs = [clauses, f"{sums}. What is 5 times 9 and what is 4 times 4", other]
    assert leaks(spark, docs, [clauses, sums]) == {(0, 0), (1, 1), (2, 0)}


def test_questions_leak_in_any_case(spark):
    legs = "How many legs has a spider?"
    # made up for the test
    docs = [QUESTION.lower(), QUESTION.upper(), f"quiz {legs}", f"a line without a stop\n{legs}", QUESTION.lower().replace("12", "15"), "how many wings has a spider"]
    assert leaks(spark, docs, [QUESTION, legs]) == {(0, 0), (1, 0), (2, 1), (3, 1), (4, 0)}


def test_short_questions_and_sums_leak_whole(spark):
    items = ["12 + 7 * 3 - 4 - 9", "Who wrote Hamlet?", "中国的首都是哪里？", "What is 12 times 7", "Add 3 4 5 6 7 8 9 and then halve it"]
    # made up for the test
    docs = [
        "Work out 12 + 7 * 3 - 4 - 9.", "so who wrote hamlet, then", "请问中国的首都是哪里, 谢谢", "What is 12 times 7? What is 5 times 9?", f"Now: {items[4]}.",
        "12, 7, 3, 4, 9", "who wrote it", "中国的首都很大", "What is 5 times 9", "Add 1 2 3 5 and then halve it",
    ]
    assert leaks(spark, docs, items) == {(i, i) for i in range(5)}


def test_planted_passages_leak(spark):
    folder = data_dir("sf0.01")
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    words = lambda t: f" {' '.join(re.findall(r'\w+', (t or '').lower()))} "
    texts = {r.item_id: words(r.text) for r in items.collect()}
    want = {(r.doc_id, i) for r in docs.collect() for i, t in texts.items() if t in words(r.text)}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == want


def test_questions_whose_sentences_begin_with_names_leak(spark):
    question = "Tom has 5 apples. Tom eats 2 of them. Tom then buys 7 more. How many apples does Tom have now?"
    other_values = "Ann has 8 apples. Ann eats 3 of them. Ann then buys 4 more. How many apples does Ann have now?"
    mixed_up = "Ann has 8 apples. Bob eats 3 of them. Cid then buys 4 more. How many apples does Dan have now?"
    docs = [question, other_values, f"Exercise. {other_values}", mixed_up]  # made up for the test
    assert leaks(spark, docs, [question]) == {(0, 0), (1, 0), (2, 0)}
