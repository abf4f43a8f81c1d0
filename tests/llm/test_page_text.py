"""Main text of pages that are hard to learn a template from; all pages are made up for the tests."""

from __future__ import annotations

import random
import time

from corpusmill.llm import page_text

SCHEMA = "page_id long, url string, html string, host string, copies long, reference string"
PAGE = "<body><div class='top'>Welcome to our site</div><div class='x'><h1>Title {0}</h1><p>Body of {0}</p></div><div>All rights kept</div></body>"


def texts(spark, rows) -> dict:
    return {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame([(*r, "x", 7, "y") for r in rows], SCHEMA)).collect()}


def test_copies_of_a_page_keep_their_article(spark):
    rows = [(i, f"http://a.example/?session={i}", PAGE.format("one")) for i in range(8)] + [(8, "http://a.example/2", PAGE.format("two"))]
    found = texts(spark, rows)
    assert all("Title one\n\nBody of one" in found[i] for i in range(8)) and "Body of two" in found[8]
    more = [(10 + i, f"http://a.example/{i}", PAGE.format(i)) for i in range(8)]
    found = texts(spark, rows + more)
    assert {found[i] for i in range(8)} == {"Title one\n\nBody of one"} and found[12] == "Title 2\n\nBody of 2"


def test_empty_pages_teach_nothing(spark):
    rows = [(100 * h + i, f"http://h{h}.example/{i}", PAGE.format(i) if i < 10 else [None, "", " "][i % 3]) for h in range(12) for i in range(25)]
    assert texts(spark, rows) == {i: f"Title {i % 100}\n\nBody of {i % 100}" if i % 100 < 10 else "" for i, _, _ in rows}


def test_deep_and_wide_pages(spark):
    deep = "<div>" * 3000 + "text {}" + "</div>" * 3000
    wide = "<ul>" + "".join(f"<li><div><p>item {{0}} {i}</p>{'<p>more</p>' if i % 7 == 3 else ''}</div></li>" for i in range(2000)) + "</ul>"
    begun = time.time()
    found = texts(spark, [(i, "http://d.example/", deep.format(i)) for i in range(6)] + [(10 + i, "http://w.example/", wide.format(i)) for i in range(6)])
    assert found[3] == "text 3" and found[12].startswith("item 2 0\n\nitem 2 1\n\n") and time.time() - begun < 60


def test_alignment_is_the_largest(spark):
    rng = random.Random(6)

    def tree(depth: int) -> str:
        tag = rng.choice(["div", "ul", "section"])
        return f"<{tag}>" + "".join(tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)) + f"</{tag}>"

    def largest(a, b) -> int:
        x, y = a.elements(), b.elements()
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, k in enumerate(x):
            for j, m in enumerate(y):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + largest(k, m) if k.tag == m.tag else 0)
        return 1 + best[-1][-1]

    for _ in range(300):
        a, b = page_text.parse(tree(4)), page_text.parse(tree(4))
        matched = page_text.align(a, b)
        assert len(matched) == largest(a, b) == len(set(matched.values()))


def test_no_pages(spark):
    assert texts(spark, []) == {}
