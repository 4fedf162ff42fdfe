"""Web pages as trees of elements and texts, with the features that tell an article from what surrounds it.

Markup in the wild leaves tags open and closes them in the wrong order; elements end where HTML
lets them end.  Trees of many pages lie in common arrays: nodes stand in page order, so the
subtree of a node is a range and its totals are differences of running sums.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

_words = lambda text: frozenset(text.split())

VOID = _words("area base br col embed hr img input link meta source track wbr")
#: Elements whose content is never shown as text.
UNREAD = _words("script style template noscript title svg math iframe object select textarea")
BLOCKS = _words("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
                " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary"
                " table tbody td tfoot th thead tr ul")
#: An opening tag ends open elements of these names, up to the nearest element of the second set.
_ENDS = {"li": (_words("li"), _words("ul ol menu")), "dt": (_words("dt dd"), _words("dl")), "dd": (_words("dt dd"), _words("dl")),
         "tr": (_words("tr"), _words("table")), "td": (_words("td th"), _words("table tr")), "th": (_words("td th"), _words("table tr"))}

#: Kinds of tags that count as features of their own.
TAGS = {"text": "", "heading": "h1 h2 h3 h4 h5 h6", "paragraph": "p", "list": "ul ol dl menu", "item": "li dt dd", "link": "a",
        "table": "table tbody tr td th", "article": "article", "main": "main", "nav": "nav", "header": "header",
        "footer": "footer", "aside": "aside", "form": "form button label input fieldset", "section": "section", "div": "div",
        "quote": "blockquote pre figure figcaption", "body": "body html"}
#: Words in classes, ids and roles, by the part of a page that they name.
TOKENS = {
    "content": "article articlebody body content entry main post story text copy",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs skip",
    "head": "header masthead top topbar logo brand branding",
    "foot": "footer bottom copyright legal colophon imprint",
    "side": "sidebar side aside widget widgets related recommended recommendations popular trending more rail teaser teasers complementary",
    "advert": "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription signup paywall overlay warning message",
    "comment": "comment comments reply replies discussion response responses respond disqus feedback",
    "share": "share sharing social follow author byline meta tags tag",
    "form": "form search login register",
    "hidden": "hidden invisible offscreen sr",
}
_TAG_BIT = {tag: 1 << k for k, names in enumerate(TAGS.values()) for tag in names.split()}
_TOKEN_BIT = {token: 1 << k for k, names in enumerate(TOKENS.values()) for token in names.split()}
_HIDDEN = _TOKEN_BIT["hidden"]
_LINK = _TAG_BIT["a"]
_CUT = re.compile(r"[^a-z]+")
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")

FEATURES = (["characters", "share_of_page", "link_share", "characters_per_node", "depth", "before", "sibling", "siblings",
             "share_of_parent", "marks_per_100", "mean_of_siblings"]
            + [f"{name}_{what}" for what in ("tag", "above") for name in TAGS]
            + [f"{name}_{what}" for what in ("token", "token_above") for name in TOKENS])


class PageTrees(HTMLParser):
    """Nodes of all pages read so far, as parallel lists.  ``part`` carries the attribute ``data-part`` of training pages."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.last, self.depth, self.texts, self.block = [], [], [], [], []
        self.tag, self.tags_above, self.token, self.tokens_above, self.part = [], [], [], [], []
        self.roots, self._block = [], 0

    def read(self, html: str) -> None:
        """Add a page."""
        self.reset()
        self.stack, self.unread = [], None
        self.roots.append(len(self.parent))
        self._open("html", 0, None)
        self.feed(html)
        self.close()
        self._close_to(0)

    def _add(self, tag: int, token: int, part: str | None, text: str | None) -> int:
        at = len(self.parent)
        if self.stack:
            above = self.stack[-1][1]
            self.parent.append(above)
            self.depth.append(self.depth[above] + 1)
            self.tags_above.append(self.tags_above[above] | self.tag[above])
            self.tokens_above.append(self.tokens_above[above] | self.token[above])
            part = part or self.part[above]
        else:
            self.parent.append(at)
            self.depth.append(0)
            self.tags_above.append(0)
            self.tokens_above.append(0)
        self.tag.append(tag)
        self.token.append(token)
        self.part.append(part)
        self.texts.append(text)
        self.block.append(self._block)
        self.last.append(at + 1)
        return at

    def _open(self, tag: str, token: int, part: str | None) -> None:
        self._block += tag in BLOCKS
        self.stack.append((tag, self._add(_TAG_BIT.get(tag, 0), token, part, None)))

    def _close_to(self, height: int) -> None:
        while len(self.stack) > height:
            tag, at = self.stack.pop()
            self.last[at] = len(self.parent)
            self._block += tag in BLOCKS

    def _end_open(self, names: frozenset, until: frozenset) -> None:
        for height in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[height][0]
            if tag in names:
                return self._close_to(height)
            if tag in until:
                return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unread:
            return
        if tag in VOID:
            self._block += tag == "hr"
            if tag == "br":
                self._add(1, 0, None, " ")
            return
        if tag in UNREAD:
            self.unread = tag
            return
        if tag in ("html", "body") and any(name == tag for name, _ in self.stack[1:]) or tag == "html":
            return
        if tag in _ENDS:
            self._end_open(*_ENDS[tag])
        elif tag in BLOCKS:
            self._end_open(frozenset("p"), BLOCKS)
        token, part = 0, None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for word in _CUT.split(_CAPITAL.sub(" ", value).lower()):
                    token |= _TOKEN_BIT.get(word, 0)
            elif name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", "").lower():
                token |= _HIDDEN
            elif name == "data-part":
                part = value
        self._open(tag, token, part)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            self.unread = None if tag == self.unread else self.unread
            return
        for height in range(len(self.stack) - 1, 0, -1):
            name = self.stack[height][0]
            if name == tag:
                return self._close_to(height)
            if tag not in BLOCKS and name in BLOCKS:
                return None

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self._add(1, 0, None, data)

    def arrays(self) -> "Nodes":
        return Nodes(self)


def _bits(values: np.ndarray, n: int) -> np.ndarray:
    return (values[:, None] >> np.arange(n) & 1).astype(np.float32)


class Nodes:
    """The nodes as arrays, and their features."""

    def __init__(self, trees: PageTrees):
        self.parent, self.last, self.depth = (np.array(x, np.int64) for x in (trees.parent, trees.last, trees.depth))
        self.tag, self.token = np.array(trees.tag, np.int64), np.array(trees.token, np.int64)
        self.tags_above, self.tokens_above = np.array(trees.tags_above, np.int64), np.array(trees.tokens_above, np.int64)
        # Characters beside white space, so that indented markup weighs nothing.
        self.own = np.array([0 if t is None or t.isspace() else len(t) for t in trees.texts], np.int64)
        marks = np.array([0 if t is None else t.count(".") + t.count(",") for t in trees.texts], np.int64)
        self.start = np.arange(len(self.parent))
        self.chars, self.marks = self.total(self.own), self.total(marks)
        self.roots = np.array(trees.roots, np.int64)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value over the subtree of each node."""
        running = np.concatenate([[0], np.cumsum(values)])
        return running[self.last] - running[self.start]

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` for each node."""
        n, up = len(self.parent), self.parent
        filled = ((self.chars > 0) & (up != self.start)).astype(np.int64)
        below = np.bincount(up, filled, n)
        order = np.lexsort((self.start, up))  # siblings side by side
        place = np.empty(n, np.int64)
        count = np.cumsum(filled[order])
        first = np.searchsorted(up[order], up[order])
        place[order] = count - np.where(first > 0, count[first - 1], 0)
        root = np.repeat(self.roots, np.diff(np.append(self.roots, n)))
        page = np.maximum(self.chars[root], 1)
        before = np.concatenate([[0], np.cumsum(self.own)])
        chars = np.maximum(self.chars, 1)
        linked = self.total(self.own * (((self.tag | self.tags_above) & _LINK) > 0))
        numbers = [np.log1p(self.chars), self.chars / page, linked / chars, self.chars / (self.last - self.start), self.depth,
                   (before[self.start] - before[root]) / page, place, below[up], self.chars / np.maximum(self.chars[up], 1),
                   100 * self.marks / chars, np.log1p(self.chars[up] / np.maximum(below[up], 1))]
        return np.hstack([np.stack(numbers, axis=1).astype(np.float32), _bits(self.tag, len(TAGS)), _bits(self.tags_above, len(TAGS)),
                          _bits(self.token, len(TOKENS)), _bits(self.tokens_above, len(TOKENS))])

    def decode(self, odds: np.ndarray) -> np.ndarray:
        """Which nodes stay, given the log-odds of each for belonging to the main text.

        A node that goes takes its subtree along.  Of all choices without a kept node under a
        dropped one, this is the likeliest: a subtree stays if its best choice is worth more than none.
        """
        worth = np.where(self.chars > 0, odds, 0.0)
        levels = np.argsort(self.depth, kind="stable")
        cuts = np.searchsorted(self.depth[levels], np.arange(1, self.depth.max(initial=0) + 2))
        by_level = np.split(levels, cuts)
        for own in by_level[:0:-1]:
            np.add.at(worth, self.parent[own], np.maximum(worth[own], 0))
        stays = (worth > 0) | (self.chars == 0)
        for own in by_level[1:]:
            stays[own] &= stays[self.parent[own]]
        return stays
