"""The main text of a web page: its article without menus, notices, adverts, forms and comments.

A page is cut into blocks of text. A classifier gives each block a cost for calling it content and one for
calling it boilerplate, and neighbours in the page or in its element tree cost something if they are told apart. The cheapest
labelling of all blocks is a minimum cut between a source and a sink, found as a maximum flow.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.sources.tables import read_table

# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select datalist button textarea".split())
# Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr input".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What elements and the words in their class, id and role say about the text in them. The first kind of boilerplate is
# never part of an article; the second may be a wrapper that holds the whole article.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset("article content entry main post story".split())
OTHER_TAGS = frozenset("nav aside footer menu dialog".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments complementary contentinfo copyright disqus"
    " newsletter pager pagination promo promoted promotion recommended related replies respond sponsor sponsored".split())
WRAPPER_TAGS = frozenset({"form", "header"})
WRAPPER_WORDS = frozenset(
    "alert banner consent cookie cookies disclaimer footer form gdpr login menu modal nav navbar navigation notice notification overlay"
    " popup privacy search share sharing sidebar signup social subscribe subscription toolbar widget".split())
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")

# Strength of what the elements say, and of the wish to label neighbours alike.
HINT_COST = 6.0
LINK_COST = 1.5
# Pages from which the weights of the text's own features are learned.
TRAINING_PAGES = 2_000


class Element:
    """An open element of the page. ``hint``: 2 article, 1 content, 0 nothing, -1 wrapper of boilerplate, -2 boilerplate."""

    __slots__ = ("depth", "hint", "holds", "parent", "state", "tag")

    def __init__(self, tag: str, parent: Element | None, hint: int):
        self.tag, self.parent, self.hint = tag, parent, hint
        self.depth = parent.depth + 1 if parent else 0
        self.holds = 0  # the strongest hint of content within it; a page's heading counts as one
        self.state: int | None = None if parent else 0


def hint(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What an element says about the text in it; the page's outermost elements say nothing."""
    if tag in ("html", "body"):
        return 0
    words: set[str] = set()
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in (value or "").replace(" ", ""):
            return -2
        if name in ("class", "id", "role"):
            words.update(w.lower() for w in WORDS.findall(value or ""))
    if tag in OTHER_TAGS or words & OTHER_WORDS:
        return -2
    if tag in WRAPPER_TAGS or words & WRAPPER_WORDS:
        return -1
    return 2 if tag in CONTENT_TAGS else int(bool(words & CONTENT_WORDS))


class Blocks(HTMLParser):
    """Cuts a page into blocks: (text, characters in links, element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, 0)
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, Element]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def cut(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((text, self.linked, self.at))
        self.parts, self.linked = [], 0

    def leave(self) -> None:
        self.open[self.at.tag] -= 1
        self.hidden -= self.at.tag in HIDDEN
        self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.cut()
        if self.at.tag == "p" or self.at.tag == tag == "li":
            self.leave()  # these end where the next one begins
        if tag in EMPTY:
            return
        self.at = Element(tag, self.at, hint(tag, attrs))
        self.open[tag] += 1
        self.hidden += tag in HIDDEN
        up, inside = self.at.parent, max(self.at.hint, int(tag == "h1"))
        while up and up.holds < inside:
            up.holds, up = inside, up.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.cut()
            if self.open[tag]:
                while self.at.tag != tag:
                    self.leave()
                self.leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[tuple[str, int, Element]]:
    """The blocks of a page in order. Markup that breaks off is read as far as it goes."""
    parser, last = Blocks(), html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and re.match("[a-zA-Z/!?]", html[last + 1 : last + 2]):
        html = html[:last]
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser.blocks


def said_by_elements(element: Element) -> int:
    """What the elements around a block say: 2 or 1 for content, 0 for nothing, -1 for boilerplate."""
    way = [element]
    while way[-1].state is None:
        way.append(way[-1].parent)
    for at in reversed(way[:-1]):
        above = at.parent.state
        if above == -1 or at.hint == -2:
            at.state = -1
        elif at.hint == -1:
            # A header within an article is its title. A wrapper around the article says nothing, nor does a form around the page's content.
            at.state = above if at.holds == 2 or at.tag == "form" and at.holds or at.tag == "header" and above == 2 else -1
        else:
            at.state = max(above, at.hint)
    return element.state


def text_features(text: str, linked: int) -> list[float]:
    """What a block's text tells by itself: its length, its share of links, marks and capitals, and whether it ends a sentence."""
    size = len(text)
    return [1.0, math.log1p(size) / 5, min(1.0, linked / size), text.count(". ") / (1 + size / 50),
            float(text[-1] in ".!?…:\"'”»"), sum(map(text.count, "©|·»›•")) / (1 + size / 50), float(text[:1].isupper())]


def min_cut(costs: list[float], links: dict[int, dict[int, float]]) -> list[bool]:
    """The cheapest labelling: True for the nodes that stay with the source.

    ``costs`` holds for each node what it costs to cut it from the source, less what it costs to keep it there. ``links`` gives the
    cost of telling two nodes apart, both ways. Flow goes from nodes with a positive cost to those with a negative one, along
    shortest ways. Nodes from which no way is left are on the source's side for good and are not searched again.
    """
    left, kept = list(costs), [False] * len(costs)
    for start in range(len(left)):
        while left[start] > 1e-12 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for to, room in links[node].items():
                    if room > 1e-12 and to not in came and not kept[to]:
                        came[to] = node
                        if left[to] < -1e-12:
                            end = to
                            break
                        queue.append(to)
            if end is None:
                for node in came:
                    kept[node] = True
                break
            way = [end]
            while way[-1] != start:
                way.append(came[way[-1]])
            flow = min(left[start], -left[end], *(links[b][a] for a, b in zip(way, way[1:])))
            for a, b in zip(way, way[1:]):
                links[b][a] -= flow
                links[a][b] += flow
            left[start] -= flow
            left[end] += flow
    return kept


def _links(blocks: list[tuple[str, int, Element]]) -> dict[int, dict[int, float]]:
    """Neighbours in the page, and the nearest blocks that share a parent; the closer in the element tree, the stronger."""
    links: dict[int, dict[int, float]] = {i: {} for i in range(len(blocks))}
    last: dict[Element, int] = {}
    for i, (_, _, element) in enumerate(blocks):
        parent = element.parent or element
        for j in {i - 1, last.get(parent, -1)} - {-1}:
            a, b, steps = element, blocks[j][2], 0
            while a is not b:
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
                steps += 1
            links[i][j] = links[j][i] = LINK_COST / (1 + steps)
        last[parent] = i
    return links


def main_text(html: str, weights: np.ndarray) -> str:
    """The blocks labelled content, in page order, one on a line."""
    blocks = page_blocks(html)
    said = [said_by_elements(element) for _, _, element in blocks]
    # Beside an article, text of which nothing is said is less likely part of it.
    unsaid = -HINT_COST / 2 if 2 in said else 0.0
    own = np.clip(np.array([text_features(text, linked) for text, linked, _ in blocks]).reshape(len(blocks), -1) @ weights, -3, 3) if blocks else []
    costs = [float(o) + (HINT_COST * np.sign(s) if s else unsaid) for o, s in zip(own, said)]
    return "\n".join(b[0] for b, keep in zip(blocks, min_cut(costs, _links(blocks))) if keep)


def fit_text_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES, rounds: int = 50) -> np.ndarray:
    """Weights of ``text_features`` by logistic regression, positive for content.

    Blocks whose elements say what they are serve as labelled rows. They come from about ``training_pages`` pages, chosen by a hash of
    their text, or from all if there are fewer. Without such blocks of both kinds all weights are 0.
    """
    share = training_pages / max(1, pages.count())
    place = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) / 1_000_000

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, int] = {}
            for html in batch["html"]:
                for text, linked, element in page_blocks(html.as_py() or ""):
                    said = said_by_elements(element)
                    if said:
                        key = (min(said, 1), *(round(x, 1) for x in text_features(text, linked)))
                        sums[key] = sums.get(key, 0) + 1
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in sums], pa.list_(pa.float64())), pa.array(list(sums.values()))], ["x", "n"])

    found = pages.where(place < share).select("html").mapInArrow(label, "x array<double>, n long").groupBy("x").agg(F.sum("n").alias("n"))
    rows = sorted((list(r.x), r.n) for r in found.collect())
    if len({r[0][0] for r in rows}) < 2:
        return np.zeros(len(text_features("a", 0)))
    x, n = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    y, x = (x[:, 0] > 0).astype(float), x[:, 1:]
    n /= np.where(y > 0, n[y > 0].sum(), n[y == 0].sum())  # both kinds weigh the same
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (n * (p - y)) + 1e-3 * w)
    return w


def extract_main_text(df: DataFrame, weights: np.ndarray, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text, to ``page_id`` and ``url`` of each row; other columns are left out.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by line breaks. A null or
    empty page, or one without an article, has an empty text. Repeated rows are treated alike.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "", weights) for html in batch["h"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch[id_col], batch["url"], texts], [id_col, "url", "text"])

    schema = df.select(id_col, "url").schema.add("text", "string")
    return df.select(id_col, "url", F.col(html_col).alias("h")).mapInArrow(read, schema)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_text_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
