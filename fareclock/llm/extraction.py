"""The main text of web pages, separated from everything around it by a minimum cut.

A page is read into blocks of text. A linear classifier gives each block a cost
for either label; these become capacities to the two terminals. Blocks that
follow each other, and more so those of one parent element, are tied by edges.
The minimum cut then labels all blocks of the page at once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown or is not prose.
UNREAD = frozenset("script style template noscript title iframe object svg canvas select option textarea button datalist".split())
# Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter
nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements that a following block-level element closes if their end tag is missing.
CLOSED_BY_BLOCK = frozenset(["p", *HEADINGS])

# Words in class, id and role that mark what surrounds an article, and the article itself.
AROUND = frozenset("""ad ads alert advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices outbrain
pager pagination popup promo promoted recommended related replies reply search share sharing sidebar signup social sponsor
sponsored subscribe subscription taboola toolbar widget complementary contentinfo""".split())
# Words that make compounds with those, as in "site-footer" or "share-buttons". Names with any other word, such as
# "has-sidebar" or "category-social", say something about an article that they may well contain.
BESIDE = frozenset("""area article articles bar block body bottom box button buttons container content fixed global google group holder icon icons inner
item items left link links list main media message messages page panel post posts primary reader readers right secondary section site slot sticky stories
text thread top unit user users wrap wrapper""".split())
WITHIN = frozenset("article body content entry main post story text".split())
# Names of the element that holds an article.
HOLDS = frozenset("article content entry main post story".split())

# Costs in favour of the main text (positive) or against it.
COSTS = {"base": -0.5, "article": 4.0, "within": 2.0, "around": -12.0, "heading": 0.5, "long": 1.5, "sentence": 0.5, "links": -3.0}
NEXT, SIBLING = 0.5, 1.0
_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    parent: int
    cost: float


@dataclass
class _Element:
    tag: str
    number: int
    article: bool = False
    within: bool = False
    around: bool = False
    form: bool = False
    unread: bool = False
    link: bool = False


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Element("", 0)]
        self.count, self.parts, self.linked = 0, [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in CLOSED_BY_BLOCK:
                    del self.open[i:]
                elif self.open[i].tag not in INLINE:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        up = self.open[-1]
        self.count += 1
        own = _Element(tag, self.count, up.article, up.within, up.around, up.form, up.unread or tag in UNREAD, up.link or tag == "a")
        own.article = up.article or tag in ("article", "main")
        own.around |= tag in ("nav", "footer", "aside", "dialog") or tag == "header" and not up.article
        # Some sites wrap a form around the whole page; an article inside isn't part of it.
        own.around |= tag == "form" and (up.article or up.within)
        own.form = (up.form or tag == "form") and tag not in ("article", "main")
        if attrs and tag not in ("body", "html"):
            names = [{w for w in _TOKEN.findall(name) if len(w) > 1}
                     for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
            if names:
                own.within |= any(not WITHIN.isdisjoint(name) and AROUND.isdisjoint(name) for name in names)
                # The header of an article is part of it.
                around = AROUND - {"header"} if own.article or own.within else AROUND
                around -= {tag} & {"form"}
                own.form &= not any(name and name <= HOLDS for name in names)
                own.around |= any(name & around and name <= AROUND | BESIDE for name in names)
            own.unread |= any(k == "hidden" for k, _ in attrs)
        self.open.append(own)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag not in INLINE)
            own = self.open[at]
            self.blocks.append(Block(text, self.open[max(at - 1, 0)].number, self.cost(own, text)))
        self.parts, self.linked = [], 0

    def cost(self, own: _Element, text: str) -> float:
        cost = COSTS["base"]
        cost += COSTS["article"] * own.article + COSTS["within"] * own.within + COSTS["around"] * (own.around or own.form)
        cost += COSTS["heading"] * (own.tag in HEADINGS) + COSTS["long"] * (text.count(" ") >= 12)
        cost += COSTS["sentence"] * (text[-1] in ".!?\"”»")
        return cost + COSTS["links"] * (self.linked > len(text) / 2)


def read_blocks(html: str) -> list[Block]:
    """The shown texts of a page in order, with character references decoded."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


def minimum_cut(costs: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source.

    A positive cost is a node's capacity from the source, a negative one its
    capacity to the sink; ``ties`` are capacities in both directions. Nodes that
    outweigh all their ties need no flow: they are on their terminal's side in
    any minimum cut, and their ties count as terminal capacity of the others.
    """
    n = len(costs)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (i, j), w in ties.items():
        near[i][j] = near[j][i] = w
    cost, sure = list(costs), [False] * n
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if sure[i] or abs(cost[i]) <= sum(near[i].values()):
            continue
        sure[i] = True
        for j, w in near[i].items():
            cost[j] += w if cost[i] > 0 else -w
            del near[j][i]
            queue.append(j)
        near[i] = {}
    source, sink = n, n + 1
    graph: list[dict[int, float]] = [dict(x) for x in near] + [{}, {}]
    for i in range(n):
        if not sure[i]:
            a, b = (source, i) if cost[i] > 0 else (i, sink)
            graph[a][b], graph[b][a] = abs(cost[i]), 0.0
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            i = queue.popleft()
            for j, w in graph[i].items():
                if w > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return [cost[i] > 0 if sure[i] else i in level for i in range(n)]
        # Push along shortest paths until this level graph is full.
        left = {i: iter(list(graph[i])) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(graph[a][b] for a, b in zip(path, path[1:], strict=False))
                for a, b in zip(path, path[1:], strict=False):
                    graph[a][b] -= flow
                    graph[b][a] += flow
                full = next(k for k in range(len(path) - 1) if graph[path[k]][path[k + 1]] <= 1e-9)
                del path[full + 1:]
                continue
            for j in left[i]:
                if graph[i][j] > 1e-9 and level.get(j) == level[i] + 1:
                    path.append(j)
                    break
            else:
                path.pop()


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, in page order; empty if there is none."""
    blocks = read_blocks(html or "")
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            ties[i - 1, i] = NEXT
        if block.parent in last:
            key = last[block.parent], i
            ties[key] = ties.get(key, 0.0) + SIBLING
        last[block.parent] = i
    keep = minimum_cut([b.cost for b in blocks], ties)
    return "\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Nothing of the article is left out or cut short, however long the page. Null
    and empty pages, and pages without an article, have an empty text. Repeated
    rows come back as often; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
