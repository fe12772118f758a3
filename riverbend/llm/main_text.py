"""The main text of web pages, found by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  A classifier weighs for each block what
speaks for content and what against it: the elements around it, the words in
their class names and ids, and how much of it is links.  That weight is the
price of putting the block on the wrong side.  Parting two blocks also has a
price, which is higher when they follow each other or sit in the same element.
The cheapest division of the page is a minimum cut, so a short line between
paragraphs stays with them, while a menu or an advert inside an article goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbend.llm.markup import attributes, tokens
from riverbend.session import ship_package

#: Elements that begin and end a block of text.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th caption pre blockquote figcaption summary address".split())
CONTAINERS = set("""html body div article main section nav aside header footer form fieldset ul ol dl menu table thead
                    tbody tfoot tr figure details dialog center hr search hgroup""".split())
#: Elements whose text isn't part of a page's prose.
NOT_PROSE = set("""script style template noscript title svg canvas iframe object audio video select option datalist
                   textarea button""".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: A new element of such a kind ends an open one of the same kind.
NOT_NESTED = set("li dt dd td th tr option".split())

BOILERPLATE_TAGS = set("nav aside footer form menu dialog search".split())
BOILERPLATE_NAMES = set("""
    ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner
    nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toc skip
    header masthead topbar toolbar footer copyright sidebar aside widget widgets related recommended
    cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login
    comment comments reply replies respond disqus share sharing social search form hidden
    complementary contentinfo""".split())
CONTENT_NAMES = set("article content entry main post story prose".split())

# What speaks for content (above zero) or against it.  A block without any sign is
# content, and that weighs as much as the ties of one block, so neighbours alone
# don't turn it into boilerplate.
NO_SIGN = 4
IN_CONTENT = 8
IN_BOILERPLATE = -24
LONG_PROSE = 4
MOSTLY_LINKS = -6
COPYRIGHT_LINE = -12
# What it costs to part neighbours.
NEXT_BLOCK = 1
SAME_ELEMENT = 2
OUTER_ELEMENT = 1

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"[.!?:;,。，।]")


class Element:
    """An open element and what it and the elements around it say about their text."""

    __slots__ = ("tag", "parent", "prose", "content", "boilerplate")

    def __init__(self, tag: str, given: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.prose = tag not in NOT_PROSE and (parent is None or parent.prose)
        self.content = parent is not None and parent.content
        #: The tag of the outermost element that marks boilerplate, or "".
        self.boilerplate = parent.boilerplate if parent else ""
        if tag in ("html", "body"):  # their class names speak about the page and not about its text
            return
        said = attributes(given)
        names = {name.lower() for key in ("class", "id", "role") for name in _NAME.findall(said.get(key, ""))}
        against, in_favour = names & BOILERPLATE_NAMES, names & CONTENT_NAMES
        heads_page = tag == "header" and not self.content
        not_shown = "hidden" in said or "display:none" in said.get("style", "").replace(" ", "").lower()
        if tag in BOILERPLATE_TAGS or heads_page or not_shown or against and not in_favour:
            self.boilerplate = self.boilerplate or tag
        elif tag in ("article", "main") or in_favour and not against:
            self.content = True
            if self.boilerplate == "form":  # some sites put the whole page into a form
                self.boilerplate = ""


class Block:
    """A run of text between two block boundaries."""

    __slots__ = ("element", "parts", "linked")

    def __init__(self, element: Element):
        self.element, self.parts, self.linked = element, [], 0


def text_blocks(page: str) -> list[Block]:
    """Cut a page into blocks; elements left open are closed as browsers do."""
    top = Element("html", "", None)
    n_open = {"html": 1}
    blocks = [Block(top)]
    in_link = False

    def leave() -> None:
        nonlocal top
        n_open[top.tag] -= 1
        top = top.parent

    for kind, value, given in tokens(page):
        if kind in ("text", "raw"):
            if kind == "text" and top.prose:
                blocks[-1].parts.append(value)
                blocks[-1].linked += len(value) if in_link else 0
            continue
        if value == "a":
            in_link = kind == "start"
        elif value == "br":
            blocks[-1].parts.append(" ")
        is_block = value in TEXT_BLOCKS or value in CONTAINERS
        if kind == "end":
            if n_open.get(value) and value not in ("html", "body"):
                while top.tag != value:
                    leave()
                leave()
        elif is_block or value in NOT_PROSE:
            while is_block and (top.tag == "p" or top.tag in NOT_PROSE) or value in NOT_NESTED and top.tag == value:
                leave()
            if value not in EMPTY:
                top = Element(value, given, top)
                n_open[value] = n_open.get(value, 0) + 1
        if blocks[-1].parts and is_block:
            blocks.append(Block(top))
        elif not blocks[-1].parts:
            blocks[-1].element = top
    return blocks


def content_weight(text: str, block: Block) -> int:
    """How much speaks for a block being content; below zero for boilerplate."""
    weight = NO_SIGN
    if block.element.content:
        weight += IN_CONTENT
    if block.element.boilerplate:
        weight += IN_BOILERPLATE
    if len(text) >= 80 and _SENTENCE.search(text):
        weight += LONG_PROSE
    if 2 * block.linked > len(text):
        weight += MOSTLY_LINKS
    if text.startswith(("©", "Copyright ", "(c) ")):
        weight += COPYRIGHT_LINE
    return weight


class FlowNetwork:
    """A graph with a source and a sink for finding a minimum cut."""

    def __init__(self, weights: list[int]):
        """Node ``i`` is tied to the source by ``weights[i]``, or to the sink if that is below zero."""
        self.source, self.sink = len(weights), len(weights) + 1
        self.edges: list[list[int]] = [[] for _ in range(self.sink + 1)]
        self.ends: list[int] = []
        self.room: list[int] = []
        for node, weight in enumerate(weights):
            if weight > 0:
                self.connect(self.source, node, weight, 0)
            elif weight < 0:
                self.connect(node, self.sink, -weight, 0)

    def connect(self, a: int, b: int, there: int, back: int) -> None:
        """An edge with these capacities; edge ``e`` and its reverse ``e ^ 1`` are neighbours."""
        self.edges[a].append(len(self.ends))
        self.edges[b].append(len(self.ends) + 1)
        self.ends += (b, a)
        self.room += (there, back)

    def steps_to_sink(self) -> list[int]:
        """Per node the least number of edges with room left on a way to the sink; -1 if there is none."""
        steps = [-1] * len(self.edges)
        steps[self.sink] = 0
        reached = [self.sink]
        for node in reached:
            for edge in self.edges[node]:
                if self.room[edge ^ 1] and steps[self.ends[edge]] < 0:
                    steps[self.ends[edge]] = steps[node] + 1
                    reached.append(self.ends[edge])
        return steps

    def fill_shortest_paths(self, steps: list[int]) -> None:
        """Send flow along paths of the given length until each has a full edge."""
        untried = [len(own) for own in self.edges]
        node, path = self.source, []
        while True:
            if node == self.sink:
                flow = min(self.room[edge] for edge in path)
                for edge in path:
                    self.room[edge] -= flow
                    self.room[edge ^ 1] += flow
                full = next(i for i, edge in enumerate(path) if not self.room[edge])
                node = self.ends[path[full] ^ 1]
                del path[full:]
            elif untried[node]:
                edge = self.edges[node][untried[node] - 1]
                if self.room[edge] and steps[self.ends[edge]] == steps[node] - 1:
                    path.append(edge)
                    node = self.ends[edge]
                else:
                    untried[node] -= 1
            elif path:
                node = self.ends[path.pop() ^ 1]
                untried[node] -= 1
            else:
                return

    def source_side(self) -> list[bool]:
        """Which nodes a minimum cut leaves with the source.  Those that could go either way stay, too."""
        while (steps := self.steps_to_sink())[self.source] >= 0:
            self.fill_shortest_paths(steps)
        return [steps[node] < 0 for node in range(self.source)]


def main_text(page: str) -> str:
    """The blocks of a page that are content, one per line, white space within a block as single spaces."""
    blocks = [(" ".join("".join(block.parts).split()), block) for block in text_blocks(page)]
    blocks = [(text, block) for text, block in blocks if text]
    weights = [content_weight(text, block) for text, block in blocks]
    places: dict[Element, int] = {}
    ties = [(i - 1, i, NEXT_BLOCK) for i in range(1, len(blocks))]
    for i, (_, block) in enumerate(blocks):
        element, inner, capacity = block.element, i, SAME_ELEMENT
        if element.tag in TEXT_BLOCKS and element.parent:
            element = element.parent
        while element is not None:
            known = element in places
            place = places.setdefault(element, len(blocks) + len(places))
            ties.append((inner, place, capacity))
            element, inner, capacity = None if known else element.parent, place, OUTER_ELEMENT
    network = FlowNetwork(weights + [0] * len(places))
    for a, b, capacity in ties:
        network.connect(a, b, capacity, capacity)
    return "\n".join(text for (text, _), kept in zip(blocks, network.source_side()) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in place of it, as ``text_col``.

    Null, empty and purely decorative pages have an empty text.  Text without any
    markup is content.  All other columns and repeated rows stay as they are,
    but a column that is already called ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)

    @pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text)

    text = extract(F.coalesce(html_col, F.lit("")))
    return pages.withColumn(text_col, text).drop(*({html_col} - {text_col}))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
