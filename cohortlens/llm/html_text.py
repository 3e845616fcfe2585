"""Extract the main text of web pages with a minimum cut.

A page becomes a row of text blocks.  Each block has a score: how much its text
and the elements around it speak for content or for boilerplate.  Scores
become capacities from a source or to a sink, and blocks that are neighbours
in the text or the element tree are tied together.  The minimum cut labels all
blocks at the least cost in scores ignored and ties broken.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, named

#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that hold no markup: they run to their closing tag, and their content is not text of the page.
RAW = frozenset("script style title textarea noscript iframe".split())
#: Elements with markup whose text is not text of the page.
UNREAD = frozenset("template object svg math select option button".split())
#: HTML elements that end an open drawing or formula, and the elements of those that may hold HTML.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol "
    "p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
HTML_IN_DRAWING = ("foreignobject", "desc", "title", "annotation-xml", "mi", "mo", "mn", "ms", "mtext")
#: Elements that hold one block each; their blocks belong to the element around them.
SINGLE = frozenset("p li h1 h2 h3 h4 h5 h6 dt dd pre blockquote figcaption".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())

#: What elements and the words of their class, id and role say; above 0 speaks for content.
ELEMENT_SCORES = {
    "article": 4, "main": 3, "nav": -6, "footer": -6, "aside": -6, "form": -6, "menu": -6, "dialog": -6, "header": -3,
}
CONTENT_WORDS = frozenset("article main content post entry story body text".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr hidden legal login menu "
    "menubar meta modal nav navbar navigation newsletter notice notices notification overlay pagination popup privacy promo "
    "promotion recommended related replies reply respond search share sharing shoutbox sidebar signup social sponsor "
    "sponsored subscribe tags toolbar widget".split()
)
BOILERPLATE_WORD_SCORE, CONTENT_WORD_SCORE = -5, 2

#: A block with this score or more reads like a part of an article.
ARTICLE_SCORE = 1.0

#: Strength of the ties between blocks of one element, and between neighbours one step apart in the element tree.
TIE, STEP_TIE = 3.0, 1.5

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LABEL_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""\shidden(?=[\s>=/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass
class Judge:
    """An element that says something about its text: what it says, the judge around it, and its blocks."""

    score: float
    outer: int
    start: int
    end: int = -1


@dataclass
class Block:
    text: str
    linked: int
    around: float
    steps: int
    parent: int


def _around(name: str, attributes: str) -> float:
    """What an element says about the text in it."""
    score = float(ELEMENT_SCORES.get(name, 0))
    if len(attributes) > 1:
        labels = " ".join(a or b or c for a, b, c in _LABELS.findall(attributes))
        words = {w.lower() for w in _LABEL_WORDS.findall(labels)}
        if words & BOILERPLATE_WORDS:
            score += BOILERPLATE_WORD_SCORE
        elif words & CONTENT_WORDS:
            score += CONTENT_WORD_SCORE
        if _HIDDEN.search(attributes):
            score += BOILERPLATE_WORD_SCORE
    # The labels of the whole page don't tell its parts apart.
    return max(score, 0.0) if name in ("html", "body") else score


class _Unread:
    """The open elements from the outermost one on whose text is left out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.count: Counter[str] = Counter()

    def in_drawing(self) -> bool:
        """Whether tags are read as those of a drawing or formula, where any element may close itself."""
        return bool(
            self.names and (self.count["svg"] or self.count["math"]) and not any(self.count[n] for n in HTML_IN_DRAWING)
        )

    def _pop(self) -> str:
        name = self.names.pop()
        self.count[name] -= 1
        return name

    def takes(self, name: str, closing: str, rest: str, around: Counter[str]) -> bool:
        """Whether a tag belongs to what is left out; ``around`` counts the open elements outside."""
        if closing:
            if self.count[name]:
                while self._pop() != name:
                    pass
                return True
            if around[name]:
                # The end of an element around them ends all that are open in it.
                self.names.clear()
                self.count.clear()
            return bool(self.names) or name in UNREAD
        if name in ENDS_DRAWING:
            while self.in_drawing():
                self._pop()
        if name in ("option", "button") and self.names and self.names[-1] == name:
            self._pop()
        if not self.names and name not in UNREAD:
            return False
        if name not in VOID and not (rest.endswith("/>") and (name in UNREAD or self.in_drawing())):
            self.names.append(name)
            self.count[name] += 1
        return True


def _judge(blocks: list[Block], judged_by: list[int], judges: list[Judge]) -> None:
    """Set what the elements around each block say about it; the innermost counts.

    An element that speaks for boilerplate is not heard if it holds most of the page's
    text and nothing outside it reads like an article: it is the page, not a part of it.
    """
    sizes = [0, *accumulate(len(b.text) for b in blocks)]
    start, end = 0, len(blocks)
    # Elements with more than half of the text lie in one another, so each block is outside for the first time once.
    for judge in judges[1:]:
        if judge.score >= 0 or 2 * (sizes[judge.end] - sizes[judge.start]) <= sizes[-1]:
            continue
        for i in (*range(start, judge.start), *range(judge.end, end)):
            blocks[i].around = judges[judged_by[i]].score
            if block_score(blocks[i]) >= ARTICLE_SCORE:
                break
        else:
            judge.score = judges[judge.outer].score
            start, end = judge.start, judge.end
            continue
        break
    for block, number in zip(blocks, judged_by):
        block.around = judges[number].score


def _pieces(page: str, unread: _Unread):
    """Texts as (None, "", text) and tags as (name, "" or "/", attributes); comments and raw elements are left out."""
    at, quotes_close = 0, True
    while (tag := page.find("<", at)) >= 0:
        if found := _NAME.match(page, tag):
            yield None, "", page[at:tag]
            rest = _REST.match(page, found.end()) if quotes_close else None
            quotes_close = quotes_close and rest is not None
            end = rest.end() if rest else page.find(">", found.end()) + 1
            if not end:
                return
            name, closing = found[1].lower(), page[tag + 1] == "/"
            at = end
            if name in RAW and not closing and not unread.in_drawing():
                close = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, end)
                if not close:
                    return
                at = page.find(">", close.end()) + 1 or len(page)
                continue
            yield name, "/" if closing else "", page[found.end() : end]
        elif page.startswith(("<!", "<?"), tag):
            yield None, "", page[at:tag]
            mark = "-->" if page.startswith("<!--", tag) else ">"
            if page.startswith("<![CDATA[", tag) and unread.in_drawing():
                mark = "]]>"
            end = page.find(mark, tag + 2)
            if end < 0:
                return
            at = end + len(mark)
        else:
            yield None, "", page[at : tag + 1]
            at = tag + 1
    yield None, "", page[at:]


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, white space collapsed and character references decoded."""
    blocks: list[Block] = []
    judges, judged_by = [Judge(0.0, 0, 0)], []
    # Open elements as (name, number of the innermost judge, number).
    elements: list[tuple[str, int, int]] = [("", 0, 0)]
    open_names: Counter[str] = Counter()
    texts: list[str] = []
    linked, in_link, made, last_depth, least_depth = 0, False, 0, 1, 1

    def end_block() -> None:
        nonlocal linked, last_depth, least_depth
        text = " ".join("".join(texts).split())
        if text:
            steps = last_depth + len(elements) - 2 * least_depth
            blocks.append(Block(text, linked, 0.0, steps, elements[-1][2]))
            judged_by.append(elements[-1][1])
            last_depth = least_depth = len(elements)
        texts.clear()
        linked = 0

    unread = _Unread()
    for name, closing, rest in _pieces(page, unread):
        if unread.names or name in UNREAD:
            if name is None or unread.takes(name, closing, rest, open_names):
                in_link = in_link and not (name == "a" and closing)
                continue
        if name is None:
            text = html.unescape(rest) if "&" in rest else rest
            texts.append(text)
            linked += len(text) if in_link else 0
        elif name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                texts.append(" ")
        else:
            end_block()
            if closing or (name == "p" and elements[-1][0] == "p") or (name == "li" and elements[-1][0] == "li"):
                if open_names[name]:
                    in_link = False
                    while True:
                        gone, judge, _ = elements.pop()
                        if judge != elements[-1][1]:
                            judges[judge].end = len(blocks)
                        open_names[gone] -= 1
                        if gone == name:
                            break
                    least_depth = min(least_depth, len(elements))
            if not closing and name not in VOID:
                made += 1
                own = _around(name, rest)
                # A header inside an article holds its title.
                judge = elements[-1][1]
                own = 0.0 if name == "header" and judges[judge].score > 0 else own
                if own:
                    judges.append(Judge(own, judge, len(blocks)))
                    judge = len(judges) - 1
                elements.append((name, judge, elements[-1][2] if name in SINGLE else made))
                open_names[name] += 1
    end_block()
    for judge in judges:
        judge.end = len(blocks) if judge.end < 0 else judge.end
    _judge(blocks, judged_by, judges)
    return blocks


def block_score(block: Block) -> float:
    """Above 0 for content: what surrounds the block, its length, and how much of it is links."""
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / len(block.text))
    return block.around + min(words, 40) / 10 - 0.7 - 4 * links


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut between content and boilerplate, by maximum flow along shortest paths (Dinic)."""
    n = len(scores)
    source, sink = n, n + 1
    arcs: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[int] = []

    def tie(a: int, b: int, forth: float, back: float) -> None:
        for start, end, size in ((a, b, forth), (b, a, back)):
            arcs[start].append(len(to))
            to.append(end)
            room.append(round(size * 100))

    for i, score in enumerate(scores):
        tie(*((source, i) if score > 0 else (i, sink)), abs(score), 0)
    for a, b, size in ties:
        tie(a, b, size, size)

    def levels() -> list[int]:
        """Steps to the sink where room is left, -1 without a way."""
        level = [-1] * (n + 2)
        level[sink] = 0
        queue = deque([sink])
        while queue:
            at = queue.popleft()
            for arc in arcs[at]:
                if room[arc ^ 1] and level[to[arc]] < 0:
                    level[to[arc]] = level[at] + 1
                    queue.append(to[arc])
        return level

    while (level := levels())[source] >= 0:
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                full = next(k for k, arc in enumerate(path) if not room[arc])
                at = to[path[full] ^ 1]
                del path[full:]
            while tried[at] < len(arcs[at]):
                arc = arcs[at][tried[at]]
                if room[arc] and level[to[arc]] == level[at] - 1:
                    path.append(arc)
                    at = to[arc]
                    break
                tried[at] += 1
            else:
                if at == source:
                    break
                at = to[path.pop() ^ 1]
                tried[at] += 1
    return [step < 0 for step in level[:n]]


def main_text(page: str | None) -> str:
    """The blocks of a page's main text, one a line; empty for a null page or one without any."""
    blocks = blocks_of(page or "")
    ties, last_of = [], {}
    for i, block in enumerate(blocks):
        before = last_of.get(block.parent)
        if before is not None:
            ties.append((before, i, TIE))
        if i and before != i - 1:
            ties.append((i - 1, i, STEP_TIE / max(block.steps, 1)))
        last_of[block.parent] = i
    kept = content_side([block_score(b) for b in blocks], ties)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` for its html: the main text of every page, empty if there is none.

    Keeps headings and paragraphs of the article, leaves out menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments.  Repeated
    rows stay; an input column called text is replaced.
    """

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select(*[named(c) for c in carried(pages, page, "text")], texts(named(page)).alias("text"))
