"""Text operators against brute force, exact round trips and held-out rows; all inputs are made up unless read from a table."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from runaudit.llm import (decontamination, html_text, language, licences, minhash, pieces, quality, queries, toxicity,
                          vectors, warc)
from runaudit.llm.common import components

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "... !!"), (5, "a"), (5, "a"), (None, "a b"), (7, "x" * 70_000)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def docs_of(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string")


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + k, 101 + k) for k in range(20)] + [(7, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert dict(rows(components(spark.createDataFrame(edges, "a long, b long")))) == {x: root(x) for x in parent}
    assert rows(components(spark.createDataFrame([], "a long, b long"))) == []


def passages_by_scan(texts, items):
    def words(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    out = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(10, len(theirs))
            for k in range(len(theirs) - size + 1 if theirs else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == theirs[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=str)


def test_benchmark_passages_match_a_scan(spark):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice(["the", "The", "é", "É", "ab1", "ΑΣ", "x_y", "of"]) for _ in range(n))
    items = [(k, draw(rng.choice([0, 1, 3, 9, 10, 14, 30]))) for k in range(12)] + [(90, None), (91, "rare"), (92, "the")]
    texts = [(k, f"{draw(rng.randrange(20))}. {rng.choice(items)[1]}, {draw(rng.randrange(9))}") for k in range(40)]
    texts += [*ODD, (900, items[5][1]), (901, items[5][1])]
    docs = docs_of(spark, texts).selectExpr("*", "1 AS start", "'kept' AS term", "2 AS n_words")
    found = decontamination.match(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert set(docs.columns) <= set(found.columns)
    got = rows(found.select("doc_id", "n_words", "n_hit", "items", "contaminated"))
    assert sorted(got, key=str) == passages_by_scan(texts, items)


def test_terms_near_each_other(spark):
    index = spark.createDataFrame([("a", 1, 0), ("b", 1, 3), ("b", 1, 9), ("a", 2, 5), ("b", 3, 5)],
                                  "term string, doc long, position int")
    pairs = spark.createDataFrame([("a", "b")], "a string, b string")
    assert rows(decontamination.near(index, pairs, 4)) == [("a", "b", 1, 0, 3)]


def groups_by_pairs(texts, percent, width):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    label = [t[0] for t in texts]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((t[0], len(s), c, t[0] == c) for t, s, c in zip(texts, sets, label, strict=True))


def test_near_duplicate_texts_match_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    texts, number = [(k, t) for k, t in ODD if k not in (None, 5)], 10
    for _ in range(6):
        base = [word() for _ in range(rng.choice([20, 80, 150]))]
        for _ in range(12):  # copies with a few changed words, some beyond the threshold
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append((number := number + 1, " ".join(copy)))
        texts += [(number := number + 1, " ".join(base).upper()), (number := number + 1, "\n".join(base))]
    docs = docs_of(spark, texts).selectExpr("*", "'x' AS node", "0 AS bands")
    assert sorted(rows(minhash.near_duplicates(docs, 85, 3))) == groups_by_pairs(texts, 85, 3)


def test_copies_well_under_the_threshold_do_not_meet(spark):
    """Made-up copies of one text, about 64 per cent similar to each other, and one pair far above the threshold."""
    rng = random.Random(4)
    base = [f"w{k}" for k in range(500)]
    texts = []
    for k in range(300):
        copy = list(base)
        for at in rng.sample(range(0, 500, 3), 21):
            copy[at] = f"own{k}-{at}"
        texts.append(copy)
    texts.append([*texts[7][:250], "other", *texts[7][251:]])
    sets = [minhash.shingle_sets(pa.array([" ".join(t)]), 3)[0] for t in texts]
    nodes = [minhash.set_hash(s) for s in sets]
    classes = spark.createDataFrame([(n, " ".join(t), n) for n, t in zip(nodes, texts, strict=True)], "node long, text string, component long")
    assert [set(r) for r in rows(minhash.meeting(classes, 3, 85))] == [{nodes[7], nodes[300]}]


def test_an_id_with_several_texts(spark):
    """Made-up rows: the first id names two texts, and only one of them has a near copy."""
    a, b = " ".join(f"a{k}" for k in range(100)), " ".join(f"b{k}" for k in range(100))
    found = rows(minhash.near_duplicates(docs_of(spark, [(1, a), (1, b), (2, b + " end"), (3, a + " end"), (4, "b0 b1 b2")]), 85, 3))
    assert sorted(found) == [(1, 98, 1, True), (1, 98, 1, True), (2, 99, 1, False), (3, 99, 1, False), (4, 1, 4, True)]


def test_near_duplicate_texts_of_odd_tables(spark):
    found = minhash.near_duplicates(docs_of(spark, ODD), 80, 5)
    assert found.count() == len(ODD) and found.where("doc_id = 5 AND kept").count() == 2
    assert rows(minhash.near_duplicates(docs_of(spark, []))) == []


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    bases = rng.normal(size=(40, 32))
    near = np.concatenate([bases, *[bases[:10] + rng.normal(scale=s, size=(10, 32)) for s in (0.05, 0.1, 0.2, 0.4)]])
    given = [(k, v.tolist()) for k, v in enumerate(near)] + [(200, (near[0] * 3).tolist()), (201, near[1].tolist())]
    unit = np.array([v for _, v in given])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    odd = [(300, None), (301, [0.0] * 32), (302, [float("nan")] * 32), (303, [None] * 32), (304, [1.0, 2.0]), (305, [])]
    table = spark.createDataFrame(given + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS n", "'t' AS t")
    found = {r[0]: r[1:] for r in rows(vectors.near_vectors(table))}
    pairs = {(given[i][0], int(close[i].sum()) - 1) for i in range(len(given))}
    assert sum(found[k][0] == n for k, n in pairs) >= 0.97 * len(pairs)
    assert all(found[k][0] <= n for k, n in pairs)
    assert found[200][1:] == (0, False) and found[201][1:] == (1, False)
    assert all(found[k] == (0, k, True) for k, _ in odd)


def test_pieces_equal_the_library(spark):
    model = pieces.read_model(spark, f"{os.environ['TOKENIZER_DIR']}/{queries.MODEL_FILE}")
    library = pieces._processor(model)
    rng = random.Random(2)
    texts = [t for _, t in ODD] + ["".join(rng.choice(" ▁ab\n\té😀<s>.") for _ in range(rng.randrange(14))) for _ in range(800)]
    docs = docs_of(spark, list(enumerate(texts))).selectExpr("*", "0 AS ids", "'x' AS _text")
    found = pieces.encode_and_decode(docs, model).select("doc_id", "ids", "decoded").collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_languages_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out").join(known, "doc_id").dropna()
    right, n = found.where("lang = lang_pred").count(), found.count()
    assert n > 100 and right >= 0.97 * n


def test_languages_of_odd_rows(spark):
    profiles = {"aa": language.ngrams("abab")[0].tolist(), "bb": language.ngrams("xyxy")[0].tolist()}
    found = dict((r[0], r[1]) for r in rows(language.identify(docs_of(spark, ODD[:4] + [(8, "abab ABAB")]), profiles)
                                           .select("doc_id", "lang_pred")))
    assert found == {1: "und", 2: "und", 3: "und", 4: "und", 8: "aa"}
    assert rows(language.identify(docs_of(spark, [(1, "text")]), {}).select("lang_pred")) == [("und",)]
    assert language.learn_profiles(spark.createDataFrame([], "text string, lang string")) == {}


@pytest.mark.parametrize(("query", "label"), [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, sf001, query, label):
    truth = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", label)
    found = query(spark, sf001).where("held_out").join(truth, "doc_id")
    right, n = found.where(f"predicted = {label}").count(), found.count()
    assert n > 50 and right >= 0.93 * n


def test_classifiers_without_labels_or_text():
    none = np.zeros((0, quality.N_FEATURES), np.float32)
    import pyarrow as pa

    texts = pa.array([t for _, t in ODD])
    assert np.isfinite(quality.fit(none, none).scores(quality.features(texts))).all()
    assert (quality.fit(quality.features(texts), none).scores(quality.features(texts))[:3] == 0).all()
    scores = toxicity.fit(["a", None], np.array([0, 0])).scores(texts)
    assert len(scores) == len(ODD) and ((scores >= 0) & (scores <= 1)).all()


def test_toxicity_slopes_match_differences():
    rng = np.random.default_rng(1)
    net = toxicity.Network()
    net.weights = [w.astype(np.float64) for w in net.weights]
    x, mask = rng.normal(size=(toxicity.WINDOW, 5, toxicity.INPUTS)), np.arange(toxicity.WINDOW)[:, None] < [32, 9, 1, 20, 4]
    labels = np.array([1, 0, 1, 0, 0.0])
    loss = lambda: np.logaddexp(0, np.where(labels == 1, -1, 1) * net.forward(x * mask[..., None], mask)).mean()
    for weights, slope in zip(net.weights, net.slopes(x * mask[..., None], mask, labels), strict=True):
        at = tuple(rng.integers(0, n) for n in weights.shape)
        weights[at] += 1e-3
        above = loss()
        weights[at] -= 2e-3
        assert abs((above - loss()) / 2e-3 - slope[at]) < 1e-4
        weights[at] += 1e-3


def test_main_text_of_pages(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body>"
            "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>B</a></ul></nav><div class=\"ad\">Buy this now, it is good.</div>"
            "<article><h1>A &amp; B</h1><p>First <b>par</b>agraph<br>goes\n on.<p>Short.</p><!-- no --></article>"
            "<section id='comments'><p>I liked this article very much and will read it again soon.</p></section>"
            "<footer>&copy; site</footer></body></html>")
    pages = docs_of(spark, [(1, page), (2, page[:page.index("Short") + 3]), (3, None), (4, ""), (5, "<"), (6, "<p"), (7, "<!--")])
    found = dict(rows(html_text.extract(pages, html="text").select("doc_id", "main_text")))
    assert found == {1: "A & B First paragraph goes on. Short.", 2: "A & B First paragraph goes on. Sho",
                     3: "", 4: "", 5: "", 6: "", 7: ""}


@pytest.mark.parametrize("words", [1, 5, 12, 17, 25, 26, 60, 400])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>"])
def test_paragraphs_before_links_are_kept(words, around):
    last, links = " ".join(["word"] * words), "<ul><li><a href='/a'>Another page</a><li><a href='/b'>One more</a></ul>"
    text = f"<h1>Title</h1><p>{'first ' * 30}</p><p>{last}</p>"
    want = " ".join(["Title", *["first"] * 30, last])
    for after in (f"<footer>{links}</footer>", f"<nav>{links}</nav>", f"<div class='related'>{links}</div>", f"<div>{links}</div>"):
        assert html_text.main_text(around.format(text) + after) == want
        inside = html_text.main_text(around.format(text + after))  # an unmarked list belongs to the article that holds it
        assert inside == (f"{want} Another page One more" if after == f"<div>{links}</div>" else want)
    listed = html_text.main_text(around.format(f"{text}{links}<p>{last}</p>"))
    assert listed.startswith(want) and listed.endswith(last) and listed.count(last) >= 2


@pytest.mark.parametrize("words", [12, 17, 25, 26, 60, 400])
def test_paragraphs_before_links_on_pages_without_an_article(words):
    last = " ".join(["word"] * words)
    page = f"<div><p>{'first ' * 30}</p><p>{last}</p></div><div><a href='/a'>Another page</a></div><div><a href='/b'>More</a></div>"
    assert html_text.main_text(page) == " ".join([*["first"] * 30, last])
    assert html_text.main_text(f"<div><a href='/in'>Log in</a></div><article><p>{last}</p></article>") == last


@pytest.mark.parametrize("wrapper", [
    "div class='content has-sidebar'", "div id=page-with-header", "div class='layout sidebar-left'", "div class=comments",
    "div class='wrap no-footer'", "div role=form", "form action='/'", "form id=form1", "section class='related'"])
@pytest.mark.parametrize("inner", ["article", "main", "div id=content", "div class='entry-content'"])
def test_articles_in_marked_wrappers_are_kept(wrapper, inner):
    end, inner_end = wrapper.split()[0], inner.split()[0]
    article = f"<{inner}><h1>Title</h1><p>{'text ' * 30}</p><div class='share'>Share this</div><p>The end.</p></{inner_end}>"
    menu, side = "<nav><a href='/'>Home</a></nav>", "<div class='sidebar'><p>Our newest pages, listed here for all readers.</p></div>"
    want = " ".join(["Title", *["text"] * 30, "The end."])
    assert html_text.main_text(f"<body><{wrapper}>{menu}{article}{side}</{end}></body>") == want


def test_furniture_with_articles_of_its_own_is_dropped():
    article = f"<article><p>{'text ' * 30}</p></article>"
    for other in ("<section id='comments'><article class='comment-body'><p>{}</p></article></section>",
                  "<div class='related-posts'><article><p>{}</p></article></div>", "<aside><article><p>{}</p></article></aside>",
                  "<div class='cookie'><div class='content'><p>{}</p></div></div>", "<form><p>{}</p></form>"):
        assert html_text.main_text(article + other.format("other " * 40)) == " ".join(["text"] * 30)


def test_linked_sources_of_an_article_are_kept():
    sources = "".join(f"<li><a href='/{k}'>Source number {k}</a></li>" for k in range(5))
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
    page = f"<body>{menu}<article><p>{'text ' * 40}</p><ul>{sources}</ul></article><footer><a href='/i'>Imprint</a></footer></body>"
    assert html_text.main_text(page) == " ".join(["text"] * 40 + [f"Source number {k}" for k in range(5)])


def test_short_paragraphs_on_plain_pages_are_kept():
    page = f"<body><div><a href='/'>Home</a></div><div><a href='/n'>News</a></div><p>{'text ' * 40}</p><p>Yes.</p>" \
           f"<p>{'more ' * 30}</p><p>The end.</p></body>"
    assert html_text.main_text(page) == " ".join(["text"] * 40 + ["Yes."] + ["more"] * 30 + ["The end."])
    assert html_text.main_text("<p>One.</p><p>Two.</p><p>Three.</p>") == "One. Two. Three."
    assert html_text.main_text("<p>Hello there</p>") == "Hello there"


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<a b='x\" ", "<div>", "</p>", "<div></p>", "<script ", "<!--", "= ", "<", "&", "class= "])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    html_text.main_text(f"<p>{part * (1_000_000 // len(part))}\"")
    assert time.perf_counter() - start < 20


def test_forms_around_a_page_without_an_article():
    page = f"<body><form id='form1'><nav><a href='/'>Home</a></nav><div><p>{'text ' * 30}</p></div></form></body>"
    assert html_text.main_text(page) == " ".join(["text"] * 30)


def test_archives_return_what_was_written(spark, tmp_path):
    long = "é<p>" + "payload\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(1, "http://www.a.org/x", long), (2, "http://b.org/", long), (3, None, None), (4, "http://a.org/x", "short"),
             (5, "not a url\n", "short"), (6, "http://[bad", ""), (7, "http://a.org/x?q=1", long + "!")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS size", "2 AS digest")
    warc.write_archives(table, str(tmp_path / "archives"))
    index = warc.write_index(str(tmp_path / "archives"), str(tmp_path / "index"), spark)
    found = {int(r.page_id): r for r in warc.read_records(index).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "1") if page_id == 2 else ("response", None))
        assert row.payload is None if page_id == 2 else bytes(row.payload) == data
    assert {r.page_id for r in warc.read_records(index, ["http://a.org/x", "http://none.org/"]).collect()} == {"1", "4"}


def test_licences_in_texts(spark):
    mit = licences.TEMPLATES["MIT"][2]
    texts = [(1, "Some text\nReleased under the MIT License.\nmore"), (2, f"intro\n\n{mit[:200]}\n{mit[200:]}\n\nend"),
             (3, "Licensed under the Apache License, Version 2.0"), (4, "The license was released under the bridge"), *ODD[:4]]
    found = licences.scan(docs_of(spark, [(k, t) for k, (_, t) in enumerate(texts)])).select("doc_id", "licences.licence")
    assert dict(rows(found)) == {0: ["MIT"], 1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: [], 6: [], 7: []}


FREE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD = licences.TEMPLATES["BSD-2-Clause"][-1].split(" THIS SOFTWARE")[0].replace("Redistributions", "* Redistributions")
LIABLE = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'


@pytest.mark.parametrize(("notice", "names"), [
    ("Copyright 2020 Foo Inc. Released under the MIT License. See the LICENSE file for details.", ["MIT"]),
    ("Released under the MIT License. Parts are licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    (FREE.format("program", "General", 2), ["GPL-2.0"]), (FREE.format("program", "General", 3), ["GPL-3.0"]),
    (FREE.format("library", "Lesser General", "2.1"), ["LGPL-2.1"]), (FREE.format("program", "Lesser General", 3), ["LGPL-3.0"]),
    (FREE.format("library", "Library General", 2), ["LGPL-2.0"]), (FREE.format("program", "Affero General", 3), ["AGPL-3.0"]),
    (f"{BSD} {LIABLE}", ["BSD-2-Clause"]),
    (f"{BSD} * Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote products "
     f"derived from this software without specific prior written permission. {LIABLE}", ["BSD-3-Clause"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("This project is licensed under the terms of the ISC license.", []),
    ("It was released under the bridge, and the license of the work is unknown.", []),
])
def test_licence_notices_inside_other_text(notice, names):
    known = licences.Templates(licences.TEMPLATES, licences.THRESHOLD)
    for text in (notice, f"{'Some words before. ' * 50}{notice} {'And some more after it. ' * 50}", f"Intro, {notice}\n\nEnd",
                 f"a b c {notice.replace(' ', chr(10))} d e f", f"{notice} {notice}"):
        assert sorted(name for name, _ in known.matches(text)) == names


def test_every_licence_template_names_its_licence():
    known = licences.Templates(licences.TEMPLATES, licences.THRESHOLD)
    for name, notices in licences.TEMPLATES.items():
        for notice in notices:
            assert known.matches(f"See here: {notice}. Thank you.") == [(name, 1.0)]


def test_held_out_rows_follow_the_id(spark):
    ids = spark.range(50).withColumnRenamed("id", "doc_id")
    found = dict(rows(ids.select("doc_id", queries._held_out(4, 2))))
    assert found == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in range(50)}
