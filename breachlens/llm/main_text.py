"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A block's evidence (the elements around it,
its length, sentences and links) gives two costs: of calling it boilerplate and
of calling it content.  These are its capacities to the source and the sink of a
network.  Neighbours on the page, and successive blocks under one parent element,
are joined by edges that make it costly to label them differently.  A maximum
flow finds the cheapest labelling: blocks that can still be reached from the
source are content.

Blocks under elements that never hold an article (menus, footers and the like, and
headers other than an article's own) are settled beforehand; their edges become
capacities of their neighbours.  Names such
as "comments" or "has-sidebar" in a class or id, and forms, are only hints: they
lower the evidence of the text inside.  A hint does not count around the page's
article or main element, nor if hardly any text would be left without what it
marks, as around a whole page.  Null and empty pages, and pages without content, give an empty
text.  Broken markup is read as browsers do in the common cases: unclosed
paragraphs and list items end where the next begins, and an icon or button without
an end tag hides nothing after it.  Pages are read whole, in time that grows with
their length, and repeated pages are read alike.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, pieces

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.DOTALL)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LINK = re.compile(r"\bhref\s*=", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RIGHTS = re.compile(r"©|\(c\) \d{4}|^copyright\b|all rights reserved", re.IGNORECASE)

#: Elements whose content is not read.  Without an end tag the first kind lasts to the end of the page.
RAW = frozenset("script style textarea title".split())
SKIPPED = RAW | frozenset("noscript template iframe object svg select button".split())
SKIPPED_TAG = re.compile(f"<(/?)({'|'.join(sorted(SKIPPED - RAW))})\\b([^>]*)>", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no part of an article.
OUTSIDE = frozenset("nav footer aside menu dialog header".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li blockquote pre td dd figcaption".split())
INSIDE = frozenset("article main".split())
#: Words in an element's class, id or role that hint at what is not the article.
OUTSIDE_HINTS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination pager popup promo promoted promotion related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
#: What a new element ends, and where the search for it stops.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr"}, "option": {"option"}}
LIMITS = frozenset("ul ol dl table".split())

#: Strength of the edges between neighbours on the page and under one parent.
NEXT, SIBLING = 0.5, 1.0
#: What a hint takes from a block's evidence.
HINTED = 8.0
#: A hint is dropped if it marks this many words, and this many times those outside all hints.
LEAST_MARKED, MOSTLY = 20, 8


class Element(NamedTuple):
    tag: str
    outside: bool
    inside: bool
    number: int  # of the nearest element that is not inline
    parent: int  # of the one around that
    mark: int  # the nearest mark around the text
    linked: bool


class Mark(NamedTuple):
    """An article or main element, or one with a hint that it is no article."""
    around: int
    hint: str  # "name" if a whole name says so, "part" if only a part of one does, else empty


class Block(NamedTuple):
    text: str
    linked: float  # share of the text inside links
    element: Element


def hint_of(tag: str, attributes: str) -> str:
    if tag == "form":
        return "name"
    if not attributes or tag in INSIDE or tag in ("body", "html"):
        return ""
    hint = ""
    for name in " ".join(map(" ".join, HINTS.findall(attributes))).split():
        words = {word.lower() for word in HINT_WORD.findall(name)}
        if name == "hidden" or words and words <= OUTSIDE_HINTS:
            return "name"
        if not words.isdisjoint(OUTSIDE_HINTS):
            hint = "part"
    return hint


def is_hidden(attributes: str) -> bool:
    return bool(attributes and HIDDEN.search(attributes) and HIDDEN.search(HINTS.sub("", attributes)))


def skipped_ends(page: str) -> dict[int, int]:
    """Where skipped elements that have an end tag begin, and where they end."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {}
    for found in SKIPPED_TAG.finditer(page):
        tag = found.group(2).lower()
        begins = begun.setdefault(tag, [])
        if found.group(1):
            if begins:
                ends[begins.pop()] = found.end()
        elif tag != "svg" or not found.group(3).endswith("/"):
            if tag in ("button", "select"):
                begins.clear()  # these cannot lie inside each other
            begins.append(found.start())
    return ends


def blocks_of(page: str) -> tuple[list[Block], list[Mark]]:
    """Blocks of text in page order, with white space already in order, and the
    marks around them."""
    blocks: list[Block] = []
    marks = [Mark(0, "")]
    stack = [Element("", False, False, 0, 0, 0, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = number = at = 0
    ends: dict[int, int] | None = None

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, min(1.0, linked / len(text)), stack[-1]))
        parts.clear()
        linked = 0

    def end_element(tags: set[str], limits: frozenset[str] = frozenset()) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for place in range(len(stack) - 1, 0, -1):
            if stack[place].tag in tags:
                opened.subtract(element.tag for element in stack[place:])
                del stack[place:]
                return
            if stack[place].tag in limits:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if stack[-1].linked:
                linked += len(text)

    while (token := TOKEN.search(page, at)) is not None:
        add(page[at:token.start()])
        at = token.end()
        ending, tag, attributes = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close_block()
        if ending:
            end_element({tag})
        elif tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in SKIPPED:
            ends = skipped_ends(page) if ends is None else ends
            at = ends.get(token.start(), at)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in INLINE:
                number += 1
                end_element({"p"}, LIMITS | {"td", "th", "button"})
                if tag in ENDS:
                    end_element(ENDS[tag], LIMITS)
            above = stack[-1]
            place = (above.number, above.parent) if tag in INLINE else (number, above.number)
            mark, hint = above.mark, hint_of(tag, attributes)
            if hint or tag in INSIDE:
                marks.append(Mark(mark, hint))
                mark = len(marks) - 1
            own_header = tag == "header" and above.inside
            opened[tag] += 1
            stack.append(Element(tag, above.outside or tag in OUTSIDE and not own_header or is_hidden(attributes),
                                 above.inside or tag in INSIDE, *place, mark,
                                 above.linked or tag == "a" and LINK.search(attributes) is not None))
    add(page[at:])
    close_block()
    return blocks, marks


def doubtful(blocks: list[Block], marks: list[Mark]) -> list[int]:
    """For each mark the outermost hint that counts for the text in it, or 0."""
    own = [0] * len(marks)
    for block in blocks:
        if not block.element.outside and block.linked < 0.5:
            own[block.element.mark] += block.text.count(" ") + 1
    words = list(own)
    for number in range(len(marks) - 1, 0, -1):
        words[marks[number].around] += words[number]
    # reader comments and teasers can be article elements too, but are shorter than the article
    longest = max((count for count, mark in zip(words[1:], marks[1:]) if not mark.hint), default=0)
    in_article, named = [False] * len(marks), [False] * len(marks)
    for number, mark in enumerate(marks[1:], 1):
        in_article[number] = in_article[mark.around] or not mark.hint
        named[number] = mark.hint == "name" or bool(mark.hint) and named[mark.around]
    elsewhere = sum(count for count, inside in zip(own, in_article) if not inside)
    dropped: set[int] = set()
    while True:
        hints = [0] * len(marks)
        held = [0] * len(marks)
        for number, mark in enumerate(marks):
            if mark.hint:
                hints[number] = hints[mark.around] or (0 if number in dropped else number)
            elif number and 2 * words[number] < max(longest, elsewhere if named[mark.around] else 0):
                hints[number] = hints[mark.around]
            held[hints[number]] += own[number]
        wide = [number for number in range(1, len(marks)) if held[number] >= max(LEAST_MARKED, MOSTLY * held[0])]
        if not wide:
            return hints
        widest = max(wide, key=lambda number: (marks[number].hint == "part", held[number]))
        # with it go the hints on elements that hold almost the same text
        dropped.update(number for number, hint in enumerate(hints)
                       if hint == widest and 20 * words[number] >= 19 * words[widest])


def evidence(block: Block, has_article: bool) -> float:
    """Log-odds that a block belongs to the article.  Where the page marks its
    article, what lies outside has to make up for that."""
    marked = (2.0 if block.element.inside else -2.0) if has_article else 0.0
    words = block.text.count(" ") + 1
    return (marked - 0.1 + min(words, 40) / 20 - 3.0 * block.linked - 3.0 * bool(RIGHTS.search(block.text))
            + 0.5 * block.text.endswith((".", "!", "?", ":", "。")) + (block.element.tag in PROSE))


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes at least cost: a positive cost is paid for labelling the node
    False, a negative one for True, an edge's weight for unequal labels.

    Flow goes from positive nodes to negative ones along shortest paths until no
    path is left.  Where a search back from a negative node meets no positive one,
    no later flow can enter the nodes it saw, so they are never searched again."""
    spare = list(costs)
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    settled: set[int] = set()
    for sink in [node for node, cost in enumerate(costs) if cost < 0]:
        while spare[sink] < -1e-9 and sink not in settled:
            toward = {sink: sink}
            waiting = deque([sink])
            source = None
            while waiting and source is None:
                node = waiting.popleft()
                for other in room[node]:
                    if other not in toward and other not in settled and room[other][node] > 1e-9:
                        toward[other] = node
                        if spare[other] > 1e-9:
                            source = other
                            break
                        waiting.append(other)
            if source is None:
                settled.update(toward)
                break
            path = [source]
            while path[-1] != sink:
                path.append(toward[path[-1]])
            flow = min(spare[source], -spare[sink], *(room[a][b] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
            spare[source] -= flow
            spare[sink] += flow
    reached = {node for node, left in enumerate(spare) if left > 1e-9}
    waiting = deque(reached)
    while waiting:
        node = waiting.popleft()
        for other, left in room[node].items():
            if left > 1e-9 and other not in reached:
                reached.add(other)
                waiting.append(other)
    return [node in reached for node in range(len(costs))]


def extract(page: str) -> str:
    """The page's article: its blocks in order, one on a line."""
    blocks, marks = blocks_of(page)
    hints = doubtful(blocks, marks)
    doubted = [hints[block.element.mark] > 0 for block in blocks]
    open_blocks = [place for place, block in enumerate(blocks) if not block.element.outside]
    node = {place: number for number, place in enumerate(open_blocks)}
    has_article = any(blocks[place].element.inside and not doubted[place] for place in open_blocks)
    costs = [evidence(blocks[place], has_article) - HINTED * doubted[place] for place in open_blocks]
    edges: list[tuple[int, int, float]] = []
    last_under: dict[int, int] = {}
    for place, block in enumerate(blocks):
        sibling = last_under.get(block.element.parent)
        if place in node and sibling in node and doubted[place] == doubted[sibling]:
            edges.append((node[sibling], node[place], SIBLING))
        if place in node and place - 1 in node:
            edges.append((node[place - 1], node[place], NEXT))
        elif place and (place in node or place - 1 in node):
            costs[node[place if place in node else place - 1]] -= NEXT
        last_under[block.element.parent] = place
    kept = minimum_cut(costs, edges)
    return "\n".join(blocks[place].text for place, keep in zip(open_blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to the pages' ids and addresses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [extract(page.decode("utf-8", "replace") if page else "")
                     for page in piece.column("html").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = [f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url")]
    return map_batches(pages.select("page_id", "url", F.col(html).alias("html")), run,
                       ", ".join([*kinds, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
