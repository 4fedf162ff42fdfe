"""Main text of web pages: boosted trees judge every node of a page, and one choice is made for the whole tree.

No table says which parts of a page are its article, so the trees learn from layouts: sentences of
a bounded number of given pages are laid out anew as articles among menus, notices, adverts,
sidebars, comments and footers, in many arrangements and with known parts.  The features
(``page_tree``) are sizes, places, tags and attribute words, never the words of a text, so what
is learned carries over to pages in any language.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from launchlens.llm.page_tree import FEATURES, TOKENS, PageTrees
from launchlens.llm.tables import written

_NODES_AT_ONCE = 50_000
_SENTENCE = re.compile(r"(?<=[.!?])\s+")
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class Forest(NamedTuple):
    """Boosted trees as arrays: a node tests ``feature <= limit`` and leads to ``low`` or ``high``; leaves lead to themselves."""

    starts: list[int]
    feature: np.ndarray
    limit: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for each row of features."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for start in self.starts:
            at = np.full(len(rows), start)
            for _ in range(self.depth):
                at = np.where(rows[every, self.feature[at]] <= self.limit[at], self.low[at], self.high[at])
            total += self.value[at]
        return 2 * total


def read_forest(model) -> Forest:
    """The trees of a fitted boosted-tree classifier, from the rules that it prints."""
    nodes, starts, weight = [], [], 0.0
    lines = iter(line.strip() for line in model.toDebugString.splitlines()[1:])

    def subtree() -> int:
        line, at = next(lines), len(nodes)
        nodes.append([0, 0.0, at, at, 0.0])
        if line.startswith("Predict:"):
            nodes[at][4] = weight * float(line.split()[1])
        else:
            feature, limit = _SPLIT.match(line).groups()
            low = subtree()
            next(lines)  # the opposite of the same test
            nodes[at] = [int(feature), float(limit), low, subtree(), 0.0]
        return at

    for line in lines:
        if line.startswith("Tree"):
            weight = float(line.split("weight ")[1].rstrip("):"))
            starts.append(subtree())
    feature, limit, low, high, value = zip(*nodes)
    return Forest(starts, np.array(feature), np.array(limit), np.array(low), np.array(high), np.array(value),
                  model.getMaxDepth())


class Layout:
    """Pages laid out at random from given sentences; ``data-part`` says what is ``in`` the main text and what is ``out``."""

    #: Elements that hold each part of a page, beside ``div`` with a class or id.
    OWN = {"content": "article main section", "menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form"}

    def __init__(self, sentences: list[str], rng: random.Random):
        self.sentences, self.rng = sentences, rng

    def some(self, least: int, most: int, make: Callable[[], str], between: str = "") -> str:
        return between.join(make() for _ in range(self.rng.randint(least, most)))

    def prose(self, most: int = 9) -> str:
        text = self.some(1, self.rng.randint(1, most), lambda: self.rng.choice(self.sentences), " ")
        if self.rng.random() < 0.2:
            half = len(text) // 2
            inline = self.rng.choice(["a", "b", "em", "span", "code"])
            text = f"{text[:half]}<{inline}>{text[half:half + 25]}</{inline}>{text[half + 25:]}"
        return text

    def phrase(self) -> str:
        words = self.rng.choice(self.sentences).split()
        return " ".join(words[:self.rng.randint(1, 7)]) or "x"

    def box(self, kind: str, inside: str, part: str = "out") -> str:
        """An element for a part of the page, named by its tag, by a word in an attribute or by both.

        Articles and menus, which their content gives away, may have no name.
        """
        tag, name, way = "div", "", self.rng.random()
        if kind in self.OWN and way < 0.5:
            tag = self.rng.choice(self.OWN[kind].split())
        if tag == "div" and (way < 0.85 or kind not in ("content", "menu")) or 0.35 < way < 0.5:
            word = self.rng.choice(TOKENS[kind].split())
            word = self.rng.choice([word, f"{word}-{self.rng.choice(['box', 'wrap', 'inner', 'list'])}", f"site-{word}", f"c{word[0]} {word}"])
            name = f' {self.rng.choice(["class", "class", "id"])}="{word}"'
        return f'<{tag}{name} data-part="{part}">{inside}</{tag}>'

    def links(self) -> str:
        link = lambda: f'<a href="/x">{self.phrase()}</a>'
        if self.rng.random() < 0.7:
            return f"<ul>{self.some(2, 12, lambda: f'<li>{link()}</li>')}</ul>"
        return self.some(2, 9, link, " | ")

    def paragraphs(self, most: int) -> str:
        return self.some(1, most, lambda: f"<p>{self.prose()}</p>")

    def junk(self, kind: str) -> str:
        """A part that is not the article, with what such parts hold."""
        one = lambda: self.rng.choice([self.prose(3), self.phrase(), f"<p>{self.prose(4)}</p>"])
        title = self.rng.choice(["", f"<h3>{self.phrase()}</h3>"])
        inside = {
            "menu": self.links, "head": lambda: self.rng.choice([f"<h1>{self.phrase()}</h1>", self.phrase(), f"<a>{self.phrase()}</a>"])
            + self.rng.choice(["", self.links(), f"<p>{self.phrase()}</p>"]),
            "foot": lambda: "© " + one() + self.rng.choice(["", self.links()]), "advert": one, "share": self.links,
            "side": lambda: title + self.rng.choice([self.links(), self.paragraphs(3), self.links() + one()]),
            "notice": lambda: one() + self.rng.choice(["", "<button>OK</button>", '<a href="/x">OK</a>']), "hidden": one,
            "form": lambda: title + f"<label>{self.phrase()}</label><input>" + self.rng.choice(["", one()]) + "<button>Go</button>",
            "comment": lambda: title + self.some(1, 9, lambda: self.rng.choice([
                f'<div class="comment"><b>{self.phrase()}</b><p>{self.prose()}</p></div>', f"<li>{self.prose()}</li>",
                f'<article class="comment"><p>{self.prose()}</p></article>', f"<p>{self.prose()}</p>"])),
        }[kind]()
        if kind in ("comment", "hidden", "advert", "notice"):  # without a name these read like the article
            tag, named, word = (self.rng.choice(x) for x in (["div", "section", "aside"], ["class", "id"], TOKENS[kind].split()))
            return f'<{tag} {named}="{word}" data-part="out">{inside}</{tag}>'
        return self.box(kind, inside)

    def article(self) -> str:
        """Blocks of an article, at times with other parts between them."""
        kinds = [lambda: f"<p>{self.prose()}</p>"] * 12 + [
            lambda: f"<h2>{self.phrase()}</h2>", lambda: f"<ul>{self.some(2, 6, lambda: f'<li>{self.prose(2)}</li>')}</ul>",
            lambda: f"<blockquote>{self.prose(3)}</blockquote>", lambda: f"<pre>{self.prose(2)}</pre>", lambda: f"<p><b>{self.prose(3)}<br>",
            lambda: f"<table><tr>{self.some(2, 6, lambda: f'<td>{self.phrase()}</td>')}</tr></table>",
            lambda: f"<figure><img><figcaption>{self.phrase()}</figcaption></figure>", lambda: f"<div>{self.prose()}</div>"]
        blocks = [self.rng.choice(kinds)() for _ in range(self.rng.choice([1, 2, 4, 8, 15, 30]))]
        if self.rng.random() < 0.3:
            blocks.insert(self.rng.randint(0, len(blocks)), self.junk(self.rng.choice(["advert", "share", "side", "notice", "foot", "comment"])))
        title = self.rng.choice([f"<h1>{self.phrase()}</h1>", f"<h1>{self.prose(1)}</h1>", ""])
        return title + "".join(blocks)

    def page(self) -> str:
        maybe = lambda kind, chance: self.junk(kind) if self.rng.random() < chance else ""
        bare = self.rng.random() < 0.12  # the article stands in the body, without an element of its own
        main = self.article() if bare else self.box("content", self.article(), "in")
        around = [maybe("advert", 0.3), main, maybe("share", 0.2), maybe("side", 0.4), maybe("comment", 0.5)]
        if self.rng.random() < 0.4:
            around = [maybe("side", 0.7), *around]
        middle = "".join(around)
        for _ in range(self.rng.choice([0, 0, 1, 2])):
            tag, name = self.rng.choice([("div", ""), ("main", ""), ("div", ' class="content"'), ("div", ' class="wrap"')])
            middle = f"<{tag}{name}>{middle}</{tag}>"
        top = [maybe("head", 0.6), maybe("menu", 0.7), maybe("notice", 0.3), maybe("advert", 0.4), maybe("form", 0.2)]
        if self.rng.random() < 0.3:
            self.rng.shuffle(top)
        body = '<body data-part="in">' if bare else "<body>"
        return f"<html>{body}{''.join(top)}{middle}{maybe('side', 0.2)}{maybe('form', 0.1)}{maybe('hidden', 0.1)}{maybe('foot', 0.85)}"


def _examples(layouts: int, seed: int):
    """Feature rows and labels of the nodes of pages laid out from the sentences of each given page."""
    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                given = PageTrees()
                given.read(html)
                sentences = [s.replace("<", "").replace("&", "") for text in given.texts if text for s in _SENTENCE.split(text.strip()) if s]
                trees, layout = PageTrees(), Layout(sentences or ["Text."], random.Random(seed * 1_000_003 + number))
                for _ in range(layouts):
                    trees.read(layout.page())
                nodes = trees.arrays()
                inside = nodes.total(nodes.own * np.array([p == "in" for p in trees.part]))
                shown = nodes.chars > 0
                rows = nodes.features()[shown].astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows)), pa.array((inside[shown] > 0).astype(np.float64))],
                                                 names=["row", "label"])
    return lay_out


def fit_main_text(pages: DataFrame, *, html: str = "html", most_pages: int = 100, layouts: int = 2000, trees: int = 30,
                  depth: int = 6, seed: int = 1) -> Forest:
    """Learn to tell articles from what surrounds them.

    At most ``most_pages`` pages, chosen by a hash of their text, lend their sentences to about ``layouts``
    training pages.  Null pages and pages of over a million characters lend none; with no page
    at all, the training pages hold a stand-in sentence.
    """
    spark = pages.sparkSession
    given = pages.select(F.col(html).alias("html")).where("length(html) BETWEEN 1 AND 1000000")
    given = [r["html"] for r in given.orderBy(F.xxhash64("html"), "html").limit(most_pages).collect()] or ["Text."]
    parts = min(len(given), 2 * spark.sparkContext.defaultParallelism)
    given = spark.createDataFrame([(text, k) for k, text in enumerate(given)], "html string, number int").repartition(parts, "number")
    rows = written(given.mapInArrow(_examples(-(-layouts // given.count()), seed), "row array<double>, label double"), "page-nodes")
    learner = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=32, minInstancesPerNode=5, seed=seed)
    return read_forest(learner.fit(rows.select(array_to_vector("row").alias("features"), "label")))


def page_texts(pages: list[str | None], forest: Forest) -> Iterator[str]:
    """Main text of each page, its blocks in page order, one a line."""
    first = 0
    while first < len(pages):
        trees, last = PageTrees(), first
        while last < len(pages) and len(trees.parent) < _NODES_AT_ONCE:
            trees.read(pages[last] or "")
            last += 1
        nodes = trees.arrays()
        stays = nodes.decode(forest.log_odds(nodes.features())).tolist()
        for start, end in zip(trees.roots, [*trees.roots[1:], len(stays)]):
            blocks: dict[int, list[str]] = {}
            for k in range(start, end):
                if stays[k] and trees.texts[k] is not None:
                    blocks.setdefault(trees.block[k], []).append(trees.texts[k])
            lines = (" ".join("".join(block).split()) for block in blocks.values())
            yield "\n".join(line for line in lines if line)
        first = last


def main_text(pages: DataFrame, forest: Forest, *, html: str = "html") -> DataFrame:
    """Extract the article of every page from its whole markup.

    Returns one row per page row: ``page`` (a struct of its other columns) and ``text``, without menus,
    headers, footers, sidebars, notices, adverts, forms and comments.  Character references are
    decoded, white space inside a block is one space, and blocks are lines.  A null or empty
    page, and one without an article, has an empty text.  Repeated pages are read row by row.
    """
    others = [pages[c] for c in pages.columns if c != html] or [F.lit(None).cast("int").alias("_")]
    rows = pages.select(F.struct(*others).alias("page"), pages[html].cast("string").alias("text"))
    schema = to_arrow_schema(rows.schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(page_texts(batch.column(1).to_pylist(), forest))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, schema.field(1).type)], schema=schema)

    return rows.mapInArrow(extract, rows.schema)
