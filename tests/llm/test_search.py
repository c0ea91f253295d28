"""Licence notices, nearest vectors and page texts against plain searches."""

from __future__ import annotations

import math
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjordfolio.llm.licenses import PHRASES, license_scan
from fjordfolio.llm import pages as page_module
from fjordfolio.llm.pages import main_text, page_texts
from fjordfolio.llm.vectors import nearest


def test_licence_places_equal_a_word_by_word_search(spark):
    texts = [
        None, "", "mit", "MIT License", "Été mit, license! MIT\nLICENSE cc by cc by-nc", "gnu general public licence",
        "x " * 3000 + "This is licensed under the GNU General Public License, version 3.",
        "Licensed, by us, under the Apache License; Version 2.0", "of the " * 500, "mit license " * 200,
        "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    rows = {row.doc_id: row for row in license_scan(frame).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places, labels = [], set()
        for label, phrase in PHRASES.items():
            size = len(phrase.split())
            found = [k for k in range(len(own)) if own[k : k + size] == phrase.split()]
            places += found
            labels |= {label} if found else set()
        row = rows[doc_id]
        assert (row.n_words, row.n_base, row.base_labels) == (len(own), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert labels <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert "gpl-3.0" in rows[6].labels
    assert "mit-grant" in rows[10].labels
    assert license_scan(frame.limit(0)).count() == 0


def test_a_whole_licence_text_is_a_wording(spark):
    wording = [f"w{k * k % 331}" for k in range(300)]
    texts = ["x " * 70 + " ".join(wording), " ".join(wording[:150]), " ".join([*wording[:90], "more", *wording[90:]]), "w1 w2"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row for row in license_scan(frame, notices={"long": " ".join(wording)}).collect()}
    assert [rows[k].labels for k in range(4)] == ["long", "", "long", ""]
    assert [rows[k].score for k in range(3)] == [1, pytest.approx(149 / 299), pytest.approx(298 / 299)]


@pytest.mark.parametrize("kind", ["random", "ties"])
def test_nearest_vectors_equal_comparing_all(spark, kind):
    numbers = np.random.default_rng(9)
    values = numbers.normal(0, 0.2, (400, 24)) if kind == "random" else numbers.integers(-1, 2, (400, 24)) / 4.0
    rows = [(k, [float(x) for x in value], 1) for k, value in enumerate(values)]
    rows += [(401, None, 0), (402, [math.nan] * 24, 0), (403, [None] * 24, 0), (450, [0.5] * 3, 0), (451, [0.25] * 3, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score long")
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v, _ in rows if k < 400 or k >= 450}
    expected = []
    for query in (k for k in whole if k % 50 == 0):
        other = [(-int(v @ whole[query]), k) for k, v in whole.items() if k != query and len(v) == len(whole[query])]
        expected += [(query, r + 1, k, -s) for r, (s, k) in enumerate(sorted(other)[:5])]
    found = nearest(frame, F.col("vec_id") % 50 == 0, block_queries=3, block_vectors=90)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


# A made-up page with everything that isn't its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="notice"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav>
<div id="sidebar"><p>Other, longer texts. They have points, and commas.</p></div>
<div class="post"><h2>Fish &amp; chips</h2><p>First, a <b>bo</b>ld word.<p>Then&nbsp;more:
 text &lt;here&gt;, and more of it, to make it long.<br>End.</p><div class="ad">Buy, buy, buy!</div>
<table><tr><td>1,5</td><td>2.</td></tr></table></div>
<form><p>Your name, please:</p><textarea>x</textarea></form><div class="comments"><p>Nice, very nice. I agree.</p></div>
<footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>Only, this."), (5, "u", "<script>x"), (6, "u", "a < b")]
    frame = spark.createDataFrame([(*page, 1) for page in pages], "page_id long, url string, html string, text int")
    rows = {row.page_id: row.text for row in page_texts(frame).collect()}
    article = "Fish & chips First, a bold word. Then more: text <here>, and more of it, to make it long. End. 1,5 2."
    assert rows == {1: article, 2: "", 3: "", 4: "Only, this.", 5: "", 6: "a < b"}
    assert all(row.n_chars == len(row.text) for row in page_texts(frame).collect())


def test_page_text_has_what_stands_beside_the_longest_part():
    long = "Many words, and points. " * 40
    body = f"<h1>Headline</h1><p>A lead, in short.</p><div><p>{long}</p><p>{long}</p></div>"
    whole = " ".join(f"Headline A lead, in short. {long} {long}".split())
    menu = "<ul><li>Home<li>About</ul>"
    for tag in ("article", "main"):
        assert main_text(f"<body>{menu}<{tag}>{body}</{tag}></body>") == whole
    sections = f"<section><p>{long}</p></section><section><p>Short, but part of it.</p></section>"
    for tag in ("article", "div"):
        assert main_text(f"<body>{menu}<{tag}>{sections}</{tag}></body>") == f"{long}Short, but part of it."


def test_page_text_keeps_parts_whose_names_only_resemble_notices():
    names = ("share-price", "menu-prices", "ad-hoc", "related-work", "notice-period")
    sections = "".join(f'<section id="{name}"><p>Part {name}, as it is. {"Words, more. " * 9}</p></section>' for name in names)
    dropped = "".join(f'<div class="x {name}"><p>Not this, at all.</p></div>' for name in ("ad", "share-buttons", "relatedPosts", "cookie-notice"))
    text = main_text(f"<body><article><h1>Head</h1>{sections}{dropped}</article></body>")
    assert all(f"Part {name}, as it is." in text for name in names)
    assert "Not this" not in text


def test_page_text_is_chosen_by_ratios_where_no_element_names_it(monkeypatch):
    menu = "<div>" + "".join(f"<div><b>Item {k}</b></div>" for k in range(20)) + "</div>"
    story = "<div>" + "<p>A long sentence, with commas, and with its points. It goes on, as stories do.</p>" * 8 + "</div>"
    page = f"<body>{menu}{story}{menu}</body>"
    assert "Item" not in main_text(page) and main_text(page).count("A long sentence") == 8
    monkeypatch.setattr(page_module, "LEAST_SPREAD", 0)
    assert "Item" in main_text(page)


@pytest.mark.parametrize("markup", ["<a '", "<a x='", "<!", "<div>", "<div>a", "<p><i>", "<b></p>"])
def test_time_for_broken_pages_grows_with_their_length(markup):
    page = markup * (200_000 // len(markup))
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 10  # hours if it grew with the square
