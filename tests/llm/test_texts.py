"""Tokenisation, classifiers, secrets, page text and decontamination on small built rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm import bpe, decontaminate, html_text, jobs, quality, secret_scan, toxicity, url_filter
from ratecraft.session import read_table

DOCS = "doc_id long, text string, score string, found string, n_chars long"


def documents(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "f", None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def test_encoding_equals_the_tokenizers_library(spark):
    random.seed(5)
    library = Tokenizer.from_file(bpe.default_vocabulary())
    letters = "abcdeaaa'sdtvreΣσςİßñ019½٣\x1c\x85 \t\n.,!<|>/é각漢😀‍\x00́"
    texts = ["".join(random.choices(letters, k=random.randint(0, 80))) for _ in range(3000)]
    texts += ["", " \n", "a<|endoftext|>B <|startoftext|>", "</w></w", "ΟΔΟΣ", "a" * 5000, "word " * 40_000]
    got = {r.doc_id: r for r in bpe.encode_texts(documents(spark, [*texts, None])).collect()}
    digests = {r.doc_id: r for r in bpe.token_digests(documents(spark, [*texts, None])).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text[:60])
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_decoding_round_trip_and_null_ids(spark):
    encoded = bpe.encode_texts(documents(spark, ["red green", "blue"]))
    assert [r.text for r in bpe.decode_ids(encoded).orderBy("doc_id").collect()] == ["red</w> green</w>", "blue</w>"]
    empty = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in bpe.decode_ids(empty).collect()] == ["", ""]


def python_spans(text):
    """The three published formats by Python's own regular expressions."""
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


# All credentials here are made up for the test.
SECRET_TEXTS = [
    None, "", "nothing here", "password=hunter22 Token : 'abc' API_KEY=\"abcdef\"", "secret=token :abcdef12", "token=token=abcdef",
    "é😀 AKIA" + "A1B2" * 5 + " AKIAX", "x" * 30 + "0123456789abcdef" * 3, "\u0001password=\u0001abcdefgh", "passwordpassword=0123456789abcdef01234567",
    "token=abcdefgh " * 300,
]


def test_secret_spans_equal_a_plain_search(spark):
    rows = secret_scan.scan(documents(spark, SECRET_TEXTS)).orderBy("doc_id").collect()
    for row, text in zip(rows, SECRET_TEXTS, strict=True):
        assert [(s.kind, s.start, s.end) for s in row.base] == python_spans(text or "")
        assert [s for s in row.spans if s.kind != "random"] == row.base


def test_random_tokens_are_found_and_words_are_not(spark):
    random.seed(2)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(random.choices(alphabet, k=44)) for _ in range(40)]  # made up for the test
    plain = ["see_the_release_notes_of_version_2_for_all_of_the_details", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "gggggggggggggggggg_123456789"]
    rows = secret_scan.scan(documents(spark, [f"id {k} end" for k in keys] + plain)).orderBy("doc_id").collect()
    assert sum([(s.kind, s.start, s.end) for s in r.spans] == [("random", 3, 47)] for r in rows[:40]) >= 36
    assert all(not r.spans for r in rows[40:])


def test_random_tokens_of_letters_only_are_found(spark):
    random.seed(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(random.choices(a, k=k)) for a, k in ((letters, 44), (letters[26:], 100)) for _ in range(40)]  # made up for the test
    plain = [
        "see_the_release_notes_of_this_version_for_all_of_the_details", "pneumonoultramicroscopicsilicovolcanoconiosis", "/usr/share/doc/packages/manual/index",
        "AbstractSingletonProxyFactoryBeanDefinitionReader", "internationalizations", "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT", "counterrevolutionaries-and-others",
    ]
    rows = secret_scan.scan(documents(spark, [f"id {k} end" for k in keys] + plain)).orderBy("doc_id").collect()
    found = [[(s.kind, s.start, s.end) for s in r.spans] == [("random", 3, 3 + len(k))] for r, k in zip(rows, keys)]
    assert sum(found[:40]) >= 36 and sum(found[40:]) >= 36
    assert all(not r.spans for r in rows[80:])


def test_redaction_masks_every_span_and_nothing_else(spark):
    docs = documents(spark, SECRET_TEXTS)
    out = secret_scan.redact(docs).orderBy("doc_id").collect()
    assert secret_scan.redact(docs).columns == docs.columns
    for row, text in zip(out, SECRET_TEXTS, strict=True):
        if not python_spans(text or ""):
            assert row.text == text
        else:
            assert "[secret]" in row.text and row.n_chars == len(row.text) and not python_spans(row.text)
    assert out[3].text == "[secret] Token : 'abc' [secret]\""


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><div id="cookie-notice"><p>We use cookies, please accept.</p></div>
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="text"><h2>Head  line</h2><p>First &amp; best, with a <a href=x>link</a>;<br>more
words.<p>Short.<ul><li>One<li>Two</ul></div><section class="comments"><p>I loved this article, thanks.</p></section><aside>Related.</aside>
<form>Sign up <input></form><script>var a = "</p>";</script><footer>&copy; me</footer></body></html>"""


def test_main_text_without_boilerplate(spark):
    pages = [PAGE, None, "", "<p>only", "<!-- open <p>x", PAGE.replace('<div class="text">', "<article>").replace("</div><section", "</article><section"), "<li>word</li>" * 20_000]
    table = spark.createDataFrame([(i, "u", p, "t") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = [r.text for r in html_text.extract_text(table).orderBy("page_id").collect()]
    body = "Head line\nFirst & best, with a link; more words.\nShort.\nOne\nTwo"
    assert got == [body, "", "", "only", "", body, "\n".join(["word"] * 20_000)]
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_a_head_without_end_tag_hides_no_text():
    for opening in ("<body><p>", "<p>", "<div>", ""):
        page = f"<html><head><title>T</title><style>p{{}}</style><template><p>not shown</p></template>{opening}Some text."
        assert [b.text for b in html_text.read_blocks(page)] == ["Some text."]


def test_an_article_inside_a_wrapper_is_content():
    inner = """<nav>Home</nav><article><header>Title</header><p>Short.</p><aside>Aside.</aside><div class="comments"><article>Nice!</article></div></article>
<div class="related"><article>Other story.</article></div><footer>Me</footer>"""
    for wrapped in (inner, f"<div class='site has-sidebar'>{inner}</div>", f"<form id=page>{inner}</form>", f"<form><div class=has-sidebar>{inner}</div></form>"):
        assert html_text.main_text(wrapped, html_text.UNTRAINED) == "Title\nShort."
    assert html_text.main_text("<main class='with sidebar'><p>Text.</p></main>", html_text.UNTRAINED) == "Text."


def test_minimum_cut_equals_the_cheapest_labelling():
    random.seed(4)
    for _ in range(30):
        n = 7
        network = html_text.FlowNetwork(n)
        odds = [random.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, random.uniform(0, 2)) for a in range(n) for b in range(a) if random.random() < 0.4]
        for i, odd in enumerate(odds):
            network.tie(*((n, i, odd) if odd > 0 else (i, n + 1, -odd)))
        for a, b, room in ties:
            network.tie(a, b, room, room)
        cost = lambda kept: sum(abs(o) for o, k in zip(odds, kept) if (o > 0) != k) + sum(r for a, b, r in ties if kept[a] != kept[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(network.source_side(n, n + 1)[:n]) == pytest.approx(best)


def test_contamination_equals_a_plain_search(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(12)] + ["É", "x9"]
    item = lambda n: " ".join(random.choices(words, k=n))
    items = [item(n) for n in (20, 13, 30, 3, 1, 5)] + [None, "", "..."]
    items.append(items[0])
    texts = [item(300) for _ in range(20)] + [items[0].upper(), f"start, {items[2]}! end", None, "", "zz " * 50 + items[1], items[0] + " " + items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.find_passages(documents(spark, texts), benchmark, "p").select("doc_id", "p", decontaminate.hit_words(F.col("p"))).orderBy("doc_id").collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for (_, found, hits), text in zip(rows, texts, strict=True):
        own, hit, names = split(text), set(), set()
        for name, test in enumerate(map(split, items)):
            for window in (test[s:s + 13] for s in range(max(1, len(test) - 12) if test else 0)):
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(name))
        assert (found.n_words, hits, found["items"]) == (len(own), len(hit), sorted(names))


def test_benchmark_items_without_an_id_are_found(spark):
    known, nameless = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    items = spark.createDataFrame([(1, known), (None, nameless), (None, None)], "item_id long, text string")
    docs = documents(spark, [known, nameless, "clean words only"])
    found = decontaminate.find_passages(docs, items, "p").orderBy("doc_id").collect()
    assert [(r.p["items"], [tuple(s) for s in r.p.spans]) for r in found] == [(["1"], [(0, 20)]), ([], [(0, 20)]), ([], [])]
    assert [r.text for r in decontaminate.remove_contaminated(docs, items).collect()] == ["clean words only"]


def test_benchmark_blocks_give_the_same_result(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"w{i + j}" for j in range(20))) for i in range(30)], "item_id long, text string")
    docs = documents(spark, [" ".join(f"w{i + j}" for j in range(40)) for i in range(10)] + ["clean words only", None])
    whole = decontaminate.find_passages(docs, items, "p").select("doc_id", "p").orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 900)
    assert decontaminate.find_passages(docs, items, "p").select("doc_id", "p").orderBy("doc_id").collect() == whole
    kept = decontaminate.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {10, 11}


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_large, job, label, least):
    scored = job(spark, data_large)
    judged = scored.where("held_out").join(read_table(spark, data_large, "labels"), "doc_id")
    right, rows = judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert rows > 500 and right >= least


def test_classifiers_without_labels_of_both_classes(spark):
    docs = documents(spark, [None, "", "text", "long " * 50_000])
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        for labels, expected in (([], 0.0), ([(1, 1), (2, 1), (3, 1), (0, None)], 1.0)):
            known = spark.createDataFrame(labels, f"doc_id long, {label} int")
            scores = docs.select(module.score(docs, module.train(docs, known), F.col("text")).alias("x")).collect()
            assert all(abs(r.x - expected) < 1e-6 for r in scores)


def test_url_rules_and_parts(spark):
    urls = {
        "https://A.Example.ORG/en/12?x=1": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://x.org/a#b": ("x.org", "/a", "org/", "allow"), "http://x.org": ("x.org", "", None, None), "http://notorg/a": ("notorg", "/a", None, None),
        "http://b.com/de/1": ("b.com", "/de/1", "com/de/", "block"), "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge(pages, jobs.URL_RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    undecided = url_filter.judge(pages.where("page_id = 2"), jobs.URL_RULES).first()
    assert undecided.verdict == "allow"


def test_few_addresses_in_many_copies_get_verdicts(spark):
    copies = [("https://a.org/x", "allow"), ("https://example.org/es/1", "block"), ("https://b.net/y", None)]
    for chosen in (copies[:1], copies[1:], copies):
        pages = spark.range(30_000).select(F.col("id").alias("page_id"), F.get(F.array(*[F.lit(u) for u, _ in chosen]), (F.col("id") % len(chosen)).cast("int")).alias("url"))
        verdicts = {(r.host, r.verdict) for r in url_filter.judge(pages, jobs.URL_RULES).select("host", "verdict").distinct().collect()}
        assert len(verdicts) == len(chosen)
        assert all((url_filter_host(u), v) in verdicts for u, v in chosen if v)
    assert url_filter.judge(pages.limit(0), jobs.URL_RULES).collect() == []


def url_filter_host(url):
    return url.split("://")[1].split("/")[0]


def test_masking_many_and_overlapping_spans(spark):
    # Made-up credentials: an assignment whose value is also an access key id, many times.
    text = " ".join(f"token=AKIA{'ABCDEFGH' * 2}{i:04d} word{i}" for i in range(2000))
    row = secret_scan.redact(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0].text == " ".join(f"[secret] word{i}" for i in range(2000)) and row[1].text is None


def test_awkward_tags_keep_the_article():
    text = "A sentence of the article, with commas, that is long enough to count as its text."
    page = lambda inner: f"<html><body><nav><a href='/'>Home</a></nav><article><p>{text}</p>{inner}<p>{text}</p></article><footer>Imprint</footer></body></html>"
    read = lambda html: html_text.main_text(html, html_text.UNTRAINED)
    for inner, found in {
        f'<section id="related-work"><p>{text}</p></section>': text, f'<p id="social-history">{text}</p>': text, '<p>See <a href="x"">this</a>.</p>': "See this.",
        f"<p title=it's>{text}</p>": text, f'<p title = "a > b">{text}</p>': text, '<div class="related"><a href="y">Other</a></div>': None,
    }.items():
        assert read(page(inner)) == "\n".join([text, *([found] if found else []), text]), inner


def test_stray_end_tags_cost_linear_time():
    html = "<article>" + "<div>" * 20_000 + "text</section></i>" * 20_000
    started = time.perf_counter()
    assert html_text.read_blocks(html)[0].text.startswith("text")
    assert time.perf_counter() - started < 5
