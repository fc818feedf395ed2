"""The main text of web pages, by a graphical model over the page's element tree.

Every block element is content or not.  What an element looks like (tag, class and id words,
length and shape of its text, share of links) speaks for one or the other, and so does its
parent: content sits inside content.  Sum-product message passing, once up and once down
the tree, combines both into each element's probability.  Both kinds of potential are
learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.labelled_pages import labelled_pages

# Elements that format words inside a block, and elements whose content is never text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr math mi mn mo ms mrow mfrac msqrt mroot msub msup msubsup mtext munder mover munderover".split()
)
UNSEEN = set("script style noscript template head title textarea select option svg annotation annotation-xml iframe object canvas audio video datalist".split())
# Elements that can stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = set("head html base basefont bgsound link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key closes an open element of the values.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# ... but never one beyond these.
SCOPES = {"ul", "ol", "dl", "table", "body", "html"}

TAG_GROUPS = {
    tag: group
    for group, tags in {
        "article": "article main",
        "nav": "nav menu",
        "header": "header",
        "footer": "footer address",
        "aside": "aside dialog",
        "form": "form button label fieldset legend input",
        "heading": "h1 h2 h3 h4 h5 h6",
        "prose": "p blockquote pre",
        "list": "ul ol dl li dt dd",
        "table": "table tbody thead tfoot tr td th caption",
    }.items()
    for tag in tags.split()
}
WORD_GROUPS = {
    word: group
    for group, words in {
        "named main": "article content main post story entry body text",
        "named menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs toolbar",
        "named header": "header masthead logo topbar",
        "named footer": "footer copyright legal colophon",
        "named side": "side sidebar widget rail related recommended recommendations aside",
        "named advert": "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion adsense",
        "named notice": "cookie cookies consent notice alert popup modal newsletter subscribe subscription signup login gdpr overlay",
        "named comment": "comment comments reply replies respond response responses discussion disqus",
        "named share": "share sharing social follow buttons",
    }.items()
    for word in words.split()
}


class Element:
    __slots__ = ("tag", "parent", "words", "attributes", "length", "linked", "closed")

    def __init__(self, tag: str, parent: int, attributes: dict[str, str | None]):
        self.tag, self.parent, self.attributes = tag, parent, attributes
        named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        self.words = {WORD_GROUPS[word] for word in re.findall("[a-z]+", named.lower()) if word in WORD_GROUPS}
        if "named main" in self.words and len(self.words) > 1:
            self.words.discard("named main")
        self.length = self.linked = 0
        self.closed = ""


class PageParser(HTMLParser):
    """Reads a page into block elements and runs of text, mending what is left open.

    ``elements`` lists parents before their children; ``runs`` holds (element, text) in
    page order, with None as the text where a block starts or ends.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, {})]
        self.runs: list[tuple[int, str | None]] = []
        self._open, self._unseen, self._links = [0], [], 0
        self.feed(page)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self._unseen == ["head"] and tag not in IN_HEAD:
            self._unseen.clear()
        if self._unseen:
            if tag == self._unseen[-1] or (self._unseen == ["head"] and tag in UNSEEN):
                self._unseen.append(tag)
            return
        if tag in UNSEEN:
            self._unseen.append(tag)
        elif tag == "a":
            self._links = 1
        elif tag == "br":
            self.runs.append((self._open[-1], " "))
        elif tag in ("html", "body"):
            self.elements[0].attributes |= dict(attributes)
        elif tag not in INLINE and tag not in VOID:
            self._close_before(CLOSES.get(tag, {"p"}))
            self._links = 0
            self.elements.append(Element(tag, self._open[-1], dict(attributes)))
            self._open.append(len(self.elements) - 1)
            self.runs.append((self._open[-1], None))
        elif tag == "hr":
            self.runs.append((self._open[-1], None))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID and tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[-1]:
                self._unseen.pop()
            elif tag == "head":
                self._unseen.clear()
        elif tag == "a":
            self._links = 0
        elif tag not in INLINE:
            for depth in range(len(self._open) - 1, 0, -1):
                if self.elements[self._open[depth]].tag == tag:
                    self._cut(depth)
                    break

    def handle_data(self, data: str) -> None:
        if self._unseen == ["head"] and data.strip():
            self._unseen.clear()
        if not self._unseen:
            element, size = self.elements[self._open[-1]], len(data.strip())
            element.length += size
            element.linked += size * self._links
            element.closed = data.rstrip()[-1:] or element.closed
            self.runs.append((self._open[-1], data))

    def _close_before(self, tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[depth]].tag
            if tag in tags:
                self._cut(depth)
            elif tag in SCOPES or tags == {"p"}:
                break

    def _cut(self, depth: int) -> None:
        del self._open[depth:]
        self._links = 0
        self.runs.append((self._open[-1], None))


def features(page: PageParser) -> list[list[str]]:
    """What speaks for or against each element of a page."""
    total, linked = [e.length for e in page.elements], [e.linked for e in page.elements]
    for i in range(len(page.elements) - 1, 0, -1):
        total[page.elements[i].parent] += total[i]
        linked[page.elements[i].parent] += linked[i]
    found = []
    for element, size, links in zip(page.elements, total, linked):
        own = element.length
        length = "none" if not own else "short" if own < 25 else "medium" if own < 100 else "long"
        names = ["constant", "tag " + TAG_GROUPS.get(element.tag, "other"), "text " + length, *element.words]
        if links * 2 > size:
            names.append("links")
        if own * 2 > total[0]:
            names.append("most text")
        if element.parent >= 0 and TAG_GROUPS.get(page.elements[element.parent].tag) == "article":
            names.append("in article " + TAG_GROUPS.get(element.tag, "other"))
        if element.closed in tuple(".!?:;…”\""):
            names.append("sentence")
        found.append(names)
    return found


class TreeModel:
    """Potentials of elements and of parents with their children, and their marginals."""

    def __init__(self, weights: dict[str, float], pairs: list[list[float]]):
        self.weights = weights
        self.pairs = pairs  # pairs[parent][child], with 1 for content

    def marginals(self, page: PageParser) -> list[float]:
        """Log-odds of each element being content, given the whole page."""
        own = [sum(map(self.weights.get, names, [0.0] * len(names))) for names in features(page)]
        parents = [element.parent for element in page.elements]
        (p00, p01), (p10, p11) = self.pairs

        upward, below = [0.0] * len(own), own[:]
        for i in range(len(own) - 1, 0, -1):
            odds = math.exp(max(-30.0, min(30.0, below[i])))
            upward[i] = math.log((p10 + p11 * odds) / (p00 + p01 * odds))
            below[parents[i]] += upward[i]
        belief = below[:]
        for i in range(1, len(own)):
            odds = math.exp(max(-30.0, min(30.0, belief[parents[i]] - upward[i])))
            belief[i] += math.log((p01 + p11 * odds) / (p00 + p10 * odds))
        return belief


def train(pages: list[str] | None = None, steps: int = 2000) -> TreeModel:
    """Learn a model from labelled pages; ``labelled_pages`` tells how they are marked.

    Elements' potentials are a logistic regression.  A parent and child's potential is how
    much more often their labels meet than they would by chance.
    """
    parsed = [PageParser(page) for page in (labelled_pages() if pages is None else pages)]
    names, labels, meetings = [], [], np.ones((2, 2))
    for page in parsed:
        own: list[int] = []
        for element in page.elements:
            inside = own[element.parent] if own else 0
            own.append(int("keep" in element.attributes or (inside and "drop" not in element.attributes)))
            if element.parent >= 0:
                meetings[inside, own[-1]] += 1
        labels += own
        names += features(page)
    known = sorted({name for each in names for name in each} | set(WORD_GROUPS.values()))
    table = np.array([[name in each for name in known] for each in names], float)
    target, weights = np.array(labels, float), np.zeros(len(known))
    for _ in range(steps):
        score = 1 / (1 + np.exp(-table @ weights))
        weights -= 2.0 * (table.T @ (score - target) / len(target) + 0.0003 * weights)
    joint = meetings / meetings.sum()
    pairs = joint / joint.sum(axis=1, keepdims=True) / joint.sum(axis=0, keepdims=True)
    return TreeModel(dict(zip(known, weights.tolist())), pairs.tolist())


def extract(page: str | None, model: TreeModel) -> str:
    """The blocks of text whose element is content, in page order, joined by one space.

    Character references are decoded and white space inside a block becomes one space.  A
    null or empty page, and one without content, gives an empty text.
    """
    if not page:
        return ""
    parsed = PageParser(page)
    content = [odds > 0 for odds in model.marginals(parsed)]
    parts = (" " if text is None else text for element, text in parsed.runs if text is None or content[element])
    return " ".join("".join(parts).split())


def main_text(html: Column, model: TreeModel) -> Column:
    """``extract`` for a column of pages."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract(page, model), na_action=None)

    return run(html)
