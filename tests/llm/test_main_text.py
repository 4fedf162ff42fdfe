"""Main text of pages: held-out layouts, a page written by hand and odd markup."""

from __future__ import annotations

import random

import numpy as np
import pytest

from launchlens.llm.main_text import Layout, fit_main_text, main_text, page_texts
from launchlens.llm.page_tree import FEATURES, PageTrees

WORDS = "river town water school people street council morning market bridge".split()


def sentence(rng):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randrange(4, 16))).capitalize() + "."


@pytest.fixture(scope="module")
def forest(spark):
    """Trees learned from a few made-up pages."""
    rng = random.Random(2)
    pages = [(f"<p>{' '.join(sentence(rng) for _ in range(30))}</p>",) for _ in range(8)] + [(None,)]
    return fit_main_text(spark.createDataFrame(pages, "html string"), layouts=400, trees=12)


def test_new_layouts_are_read_right(forest):
    rng = random.Random(7)
    layout = Layout([sentence(rng) for _ in range(200)], rng)
    wrong = total = 0
    for _ in range(200):
        trees = PageTrees()
        trees.read(layout.page())
        nodes = trees.arrays()
        stays = nodes.decode(forest.log_odds(nodes.features()))
        inside = np.array([part == "in" for part in trees.part])
        wrong += nodes.own[stays != inside].sum()
        total += nodes.own[inside].sum()
    assert wrong < 0.03 * total


def test_page_by_hand_and_odd_rows(spark, forest):
    body = "The river rose by two metres, and people left the town. " * 3
    page = (f'<html><head><title>No</title><script>"</p>"</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            f'<div class="cookie-notice">We use cookies, as others do.</div><article><h1>A &amp; B</h1><p><b>First \n&lt;line&gt;.<br>'
            f'<p>{body}</p><div class="ad">Buy this.</div><p>{body}</article><div id="comments"><p>{body}</p></div><footer>&copy; We</footer>')
    rows = [(1, None, "a"), (2, "", "b"), (3, page, "c"), (3, page, "c"), (4, "</p><<>&#xZZ; <p", "d"), (5, f"<p>{body * 3000}</p>", "e")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r["page"]["page_id"], r["page"]["text"], r["text"]) for r in main_text(table, forest).collect())
    want = "\n".join(["A & B", "First <line>.", body.strip(), body.strip()])
    assert got[:4] == [(1, "a", ""), (2, "b", ""), (3, "c", want), (3, "c", want)]
    assert got[5][2] == (body * 3000).strip()
    assert main_text(table.select("html"), forest).count() == 6 and main_text(table.limit(0), forest).collect() == []


def test_a_dropped_node_takes_its_subtree_along():
    trees = PageTrees()
    trees.read("<div><p>one</p></div><div><p>two</p></div>")
    nodes = trees.arrays()
    assert nodes.features().shape == (7, len(FEATURES))
    kept = [trees.texts[k] for k in np.flatnonzero(nodes.decode(np.array([1., -5, 2, 2, -1, 2, 2]))) if trees.texts[k]]
    assert kept == ["two"]


def test_blocks_end_where_html_lets_them_end():
    class Everything:
        def log_odds(self, rows):
            return np.ones(len(rows))
    assert list(page_texts(["<ul><li>a<li>b <b>c</b>d</ul>e<table><tr><td>f<td>g</table>", None], Everything())) == [
        "a\nb cd\ne\nf\ng", ""]
