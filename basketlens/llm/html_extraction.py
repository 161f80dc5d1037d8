"""Main text of web pages, by boosted trees over the nodes of the page.

Every block element is a node with features of its subtree, attributes and
siblings. The trees give its log-odds of holding main text. Decoding then
picks the most probable consistent choice: what a dropped node contains is
dropped with it, and what is kept lies in kept nodes only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.boosted_trees import BoostedTrees
from basketlens.llm.sample_pages import MARK, PageMaker

TRAINING_PAGES = 1_000
TREES = 60
PAGES_AT_A_TIME = 400

# Elements with raw text, which hold no tags and run to the end of the page if their end tag is missing.
RAW = "script|style|textarea|title|iframe"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*+(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+)>|<[!?][^>]*+>""",
    re.S | re.I,
)
# Elements that hold no text of the page, though tags.
UNSEEN = frozenset("noscript template select button svg object canvas math audio video".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose end tag may be left out, and what ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner bottom branding breadcrumb breadcrumbs comment comments consent contact cookie "
    "cookies copyright discussion disqus foot footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popular popup promo promoted related reply respond responses search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags toolbar top widget".split()
)
MAIN_NAMES = frozenset("article body content entry main page post story text".split())
ASIDE_TAGS, MAIN_TAGS = frozenset("nav footer aside header form menu dialog fieldset".split()), frozenset(("article", "main"))
STOPS = re.compile(r"[.,;:!?]")


class Nodes:
    """Block elements and text runs of several pages, as parallel lists."""

    def __init__(self) -> None:
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.tag: list[str] = []
        self.aside: list[int] = []
        self.main: list[int] = []
        self.inputs: list[int] = []
        self.run_node: list[int] = []
        self.run_text: list[str] = []
        self.run_linked: list[int] = []

    def _open(self, tag: str, parent: int, attributes: str) -> int:
        aside, main = tag in ASIDE_TAGS, tag in MAIN_TAGS
        if "=" in attributes:
            names = {n.lower() for value in NAMES.findall(attributes) for n in NAME.findall(value)}
            aside, main = aside + len(names & ASIDE_NAMES), main + len(names & MAIN_NAMES)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.tag.append(tag)
        self.aside.append(int(aside))
        self.main.append(int(main))
        self.inputs.append(0)
        return len(self.parent) - 1

    def _cut(self, n_nodes: int, n_runs: int) -> None:
        """Forget all nodes and text runs after the first ones."""
        for values in (self.parent, self.depth, self.tag, self.aside, self.main, self.inputs):
            del values[n_nodes:]
        for values in (self.run_node, self.run_text, self.run_linked):
            del values[n_runs:]

    def add_page(self, html: str) -> None:
        stack = [self._open("", -1, "")]
        pieces: list[str] = []
        linked, in_link, at = 0, False, 0
        # Open unseen elements, with what there was before each. Their end tag restores that; without one
        # before their parent ends, what follows them is text of the page.
        unseen: list[tuple] = []

        def end_run() -> None:
            nonlocal linked
            text = " ".join("".join(pieces).split())
            if text:
                self.run_node.append(stack[-1])
                self.run_text.append(text)
                self.run_linked.append(min(linked, len(text)))
            pieces.clear()
            linked = 0

        for match in MARKUP.finditer(html):
            start = match.start()
            if start > at:
                pieces.append(unescape(html[at:start]))
                linked += in_link * (start - at)
            at = match.end()
            closing, tag, attributes = match.group(2, 3, 4)
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                end_run()
                if not closing:
                    if len(stack) > (unseen[-1][1] if unseen else 1) and self.tag[stack[-1]] == "p":
                        stack.pop()
                    while len(stack) > 1 and tag in ENDED_BY.get(self.tag[stack[-1]], ()):
                        stack.pop()
                    while unseen and unseen[-1][1] > len(stack):
                        unseen.pop()
                    stack.append(self._open(tag, stack[-1], attributes))
                elif any(self.tag[n] == tag for n in reversed(stack)):
                    while self.tag[stack.pop()] != tag:
                        pass
                    while unseen and unseen[-1][1] > len(stack):
                        unseen.pop()
                    in_link = False
            elif tag in UNSEEN:
                if not closing and not attributes.endswith("/"):
                    sizes = len(self.parent), len(self.run_node), self.inputs[stack[-1]]
                    unseen.append((tag, len(stack), sizes, pieces[:], linked, in_link))
                elif closing and any(u[0] == tag for u in unseen):
                    while unseen[-1][0] != tag:
                        unseen.pop()
                    _, depth, sizes, pieces[:], linked, in_link = unseen.pop()
                    del stack[depth:]
                    self._cut(*sizes[:2])
                    self.inputs[stack[-1]] = sizes[2]
            elif tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            elif tag == "hr":
                end_run()
            elif tag == "input":
                self.inputs[stack[-1]] += 1
        if at < len(html):
            pieces.append(unescape(html[at:]))
        end_run()

    def levels(self) -> list[np.ndarray]:
        """Nodes by depth, from the roots down."""
        depth = np.array(self.depth)
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def features(self) -> np.ndarray:
        parent = np.array(self.parent)
        up = np.maximum(parent, 0)
        size = len(parent)
        owner = np.array(self.run_node, np.int64)
        length = np.array([len(t) for t in self.run_text], float)
        stops = np.array([len(STOPS.findall(t)) for t in self.run_text], float)
        own = [np.bincount(owner, w, size) for w in (length, np.array(self.run_linked, float), stops, np.ones(len(owner)))]
        sums = np.column_stack([*own, np.ones(size), np.array(self.inputs, float)])
        levels = self.levels()
        for level in reversed(levels[1:]):
            np.add.at(sums, parent[level], sums[level])
        text, links, stop, runs, nodes, inputs = sums.T
        aside, main = np.array(self.aside, float), np.array(self.main, float)
        aside_above, main_above, page = np.zeros(size), np.zeros(size), np.arange(size)
        for level in levels[1:]:
            above = parent[level]
            aside_above[level] = aside_above[above] + aside[above]
            main_above[level] = main_above[above] + main[above]
            page[level] = page[above]
        siblings = np.bincount(up, minlength=size)[up]
        tags = np.array(self.tag)
        heading = np.isin(tags, ["h1", "h2", "h3", "h4", "h5", "h6"])
        item = np.isin(tags, ["li", "ul", "ol", "dl", "dt", "dd", "td", "tr"])
        some = np.maximum(text, 1)
        # Titles in the subtree, and the share of the page's text that comes before the node. Nodes are numbered in page order.
        titles = (tags == "h1").astype(float)
        for level in reversed(levels[1:]):
            np.add.at(titles, parent[level], titles[level])
        before = np.concatenate(([0.0], np.cumsum(own[0])))[:-1]
        before = (before - before[page]) / np.maximum(text[page], 1)
        return np.column_stack((
            np.array(self.depth), np.log1p(text), links / some, stop / some, text / np.maximum(runs, 1), nodes / some,
            aside, main, aside_above, main_above, inputs, siblings, text / np.maximum(text[up], 1), text / np.maximum(text[page], 1),
            links[up] / np.maximum(text[up], 1), heading, item, tags == "p",
            titles, titles[up], before,
            text[up] / np.maximum(text[page], 1), text[up] / np.maximum(runs[up], 1), stop[up] / np.maximum(text[up], 1),
        ))

    def kept(self, log_odds: np.ndarray) -> np.ndarray:
        """The most probable choice in which nothing is kept inside a dropped node."""
        keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
        parent, levels = np.array(self.parent), self.levels()
        below_kept = np.zeros(len(parent))
        for level in reversed(levels[1:]):
            best = np.maximum(keep[level] + below_kept[level], drop[level])
            np.add.at(below_kept, parent[level], best)
            np.add.at(drop, parent[level], drop[level])
        kept = keep + below_kept > drop
        kept[levels[0]] = True
        for level in levels[1:]:
            kept[level] &= kept[parent[level]]
        return kept


@lru_cache(1)
def train() -> BoostedTrees:
    """Learn from made-up pages of many layouts; the same model every time."""
    maker, nodes = PageMaker(seed=1), Nodes()
    for _ in range(TRAINING_PAGES):
        nodes.add_page(maker.page())
    wanted = np.zeros(len(nodes.parent), bool)
    wanted[[n for n, t in zip(nodes.run_node, nodes.run_text, strict=True) if MARK in t]] = True
    for level in reversed(nodes.levels()[1:]):
        np.logical_or.at(wanted, np.array(nodes.parent)[level], wanted[level])
    return BoostedTrees(trees=TREES).fit(nodes.features(), wanted.astype(float))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order, joined by empty lines."""
    nodes, first_run = Nodes(), [0]
    for html in pages:
        nodes.add_page(html)
        first_run.append(len(nodes.run_node))
    if not pages:
        return []
    kept = nodes.kept(model.log_odds(nodes.features()))
    return [
        "\n\n".join(t for n, t in zip(nodes.run_node[a:b], nodes.run_text[a:b], strict=True) if kept[n])
        for a, b in zip(first_run, first_run[1:], strict=False)
    ]


def extract_text(pages: DataFrame, html_col: str = "html", model: BoostedTrees | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` to every row, in place of ``html_col``.

    A null or empty page, or one without main text, has an empty text.
    Columns of these names are replaced.
    """
    model = model or train()

    @F.pandas_udf("string")
    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = [p or "" for p in batch]
            parts = (pages[i : i + PAGES_AT_A_TIME] for i in range(0, len(pages), PAGES_AT_A_TIME))
            yield pd.Series([text for part in parts for text in main_texts(part, model)], dtype=object)

    rows = pages.drop(*{"text", "n_chars"} - {html_col})
    found = rows.withColumn("_text", of_pages(F.col(html_col)))
    others = [F.col(f"`{c}`") for c in rows.columns if c != html_col]
    return found.select(*others, F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))
