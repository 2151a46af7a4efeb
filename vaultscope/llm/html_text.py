"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, an element whose content is no text, a tag, or text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
#: Elements inside a line of text; all others part blocks.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
FRAME = {"nav", "aside", "footer", "form", "header", "menu", "dialog", "button"}
MAIN = {"article", "main"}
BOXES = FRAME | MAIN | {"div", "section", "ul", "ol", "dl", "table"}
#: Words in the class or id of boxes that hold no article text.
COMMENT_WORD = re.compile(r"comments?|replies|respond|disqus", re.I)
ADVERT_WORD = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*", re.I)
FRAME_WORD = re.compile(
    rf"{COMMENT_WORD.pattern}|{ADVERT_WORD.pattern}|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|widget"
    r"|menu|nav\w*|breadcrumbs?|header|footer|related|share|sharing|social|login|search",
    re.I,
)
#: Words that a frame's name may have besides; others, as in with-sidebar, speak of the layout around the article.
BOX_WORD = re.compile(
    r"site|page|main|top|bottom|left|right|primary|secondary|global|mobile|user|reader|post|article|entry|blog"
    r"|box|bar|area|list|section|block|wrap|wrapper|container|inner|links?|items?|buttons?|form|text|slot|unit|\d*",
    re.I,
)
REPLY = re.compile(r"(?:^|\s)(comment|reply)(?=$|[\s_-])", re.I)  # readers' comments may be articles of their own
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Places that are settled when the whole page is read: an article in a frame, text in a form around it, and frames
# in which no article is the page's own.
FRAMED, FORM, SHUT = 2, 3, -2
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")
# Labelled blocks: words and link density of the block, of the one before and of the one after; where it stands
# (1 in an article, 0 in neither, -1 in a frame such as a menu); 1 for article text.
LABELLED = """
 9 0.0   1 1.0  60 0.0   1  1
60 0.0   9 0.0  45 0.1   1  1
 1 0.0  60 0.0  80 0.0   1  1
 3 0.0  30 0.0   0 0.0   1  1
25 0.2  70 0.0   2 0.0   1  1
 6 1.0  50 0.0  40 0.0   1  1
 2 0.0   0 0.0   0 0.0   1  1
 8 0.0  60 0.0   1 1.0   1  1
 2 0.0  40 0.0   3 1.0   1  1
 3 0.0   0 0.0   2 1.0   1  1
15 0.0   2 1.0   4 1.0   1  1
 1 1.0   1 1.0   1 1.0   1  1
 3 1.0  50 0.0   2 1.0   1  1
 2 1.0   3 0.0  60 0.0   1  1
 2 1.0   3 1.0  60 0.0   1  1
15 0.9   2 1.0  20 0.9   1  1
80 0.0   4 1.0   5 0.5   1  1
70 0.0   5 0.0  60 0.0   0  1
40 0.1  50 0.0  12 0.0   0  1
12 0.0  40 0.1  55 0.0   0  1
90 0.0   0 0.0   0 0.0   0  1
 5 0.0  60 0.0  70 0.0   0  1
 4 0.0  50 0.0  40 0.0   0  1
 2 0.0  45 0.0  65 0.0   0  1
 8 0.0   2 1.0  70 0.0   0  1
20 0.0  45 0.0   3 1.0   0  1
30 0.5  40 0.0  20 0.0   0  1
 9 0.0  60 0.0   2 1.0   0  1
 9 0.0   0 0.0   0 0.0   0  1
22 0.0   1 1.0   3 0.0   0  1
 2 0.0   0 0.0   0 0.0   0  1
 3 0.0   5 0.0   4 0.0   0  1
 1 0.0  20 0.0  10 0.0   0  1
 4 0.0   3 1.0   2 0.0   0  1
 6 0.0  25 0.0   1 1.0   0  1
 1 1.0   1 1.0   1 1.0   0  0
 2 1.0   3 1.0  60 0.0   0  0
 2 1.0  40 0.0  50 0.0   0  0
 4 1.0   0 0.0   9 0.0   0  0
 4 0.9  80 0.0   2 1.0   0  0
 3 0.0   2 1.0   4 1.0   0  0
15 0.8   2 1.0  20 0.9   0  0
 5 0.0   0 0.0   2 1.0   0  0
 1 0.0  25 0.0   2 1.0   0  0
 2 0.0  60 0.0   1 1.0   0  0
 1 1.0   0 0.0   1 1.0  -1  0
 7 0.0   1 1.0   9 0.0  -1  0
30 0.0   9 0.0  60 0.0  -1  0
65 0.0  40 0.0  10 0.0  -1  0
12 0.1  70 0.0   0 0.0  -1  0
90 0.0   2 0.0  50 0.0  -1  0
"""


@dataclass
class Block:
    text: str
    words: int
    links: float
    place: int


def blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, with white space made single and character references decoded."""
    out: list[Block] = []
    boxes: list[tuple[str, int]] = []
    text: list[str] = []
    linked: list[str] = []
    in_link = False

    def close() -> None:
        if words := "".join(text).split():
            out.append(Block(" ".join(words), len(words), len("".join(linked).split()) / len(words), boxes[-1][1] if boxes else 0))
        text.clear()
        linked.clear()

    for token in TOKEN.finditer(html or ""):
        tag = token[3]
        if tag is None:
            part = token[0]
            if part[0] != "<" or part == "<":
                text.append(part := unescape(part))
                if in_link:
                    linked.append(part)
            elif token[1]:
                close()
            continue
        tag, ends = tag.lower(), bool(token[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
                linked.append(" ")
            elif tag == "br":
                text.append(" ")
            continue
        close()
        in_link = False
        if tag not in BOXES:
            continue
        if not ends:
            boxes.append((tag, _place(tag, token[4], boxes[-1][1] if boxes else 0)))
        elif any(name == tag for name, _ in boxes):
            while boxes.pop()[0] != tag:
                pass
    close()
    return _settle(out)


def _settle(found: list[Block]) -> list[Block]:
    """Frames and forms that stand around most of the page's text are wrappers, and what they hold is the page's own."""
    words = dict.fromkeys((0, 1, FRAMED, FORM), 0)
    for b in found:
        words[b.place] = words.get(b.place, 0) + b.words
    places = {
        FRAMED: 1 if words[FRAMED] > words[0] + words[1] + words[FORM] else -1,
        FORM: 0 if words[FORM] > words[0] else -1,
        SHUT: -1,
    }
    for b in found:
        b.place = places.get(b.place, b.place)
    return found


def _named(names: str, words: re.Pattern) -> bool:
    """Whether a whole name is made of these and other words for frames and boxes."""
    for name in names.split():
        parts = re.split("[_-]+", name)
        if any(map(words.fullmatch, parts)) and all(FRAME_WORD.fullmatch(p) or BOX_WORD.fullmatch(p) for p in parts):
            return True
    return False


def _place(tag: str, attributes: str, outer: int) -> int:
    if outer == SHUT:
        return SHUT
    names = " ".join(m[1].strip("\"'") for m in NAMES.finditer(attributes))
    if tag in MAIN:
        if REPLY.search(names) or any(map(ADVERT_WORD.fullmatch, names.split())):
            return SHUT
        return FRAMED if tag == "article" and outer in (-1, FRAMED) else 1
    inside, framed = outer in (1, FRAMED), _named(names, FRAME_WORD)
    if tag == "form" and outer in (0, FORM) and not framed:
        return FORM
    if framed or tag in FRAME and not (tag == "header" and inside):
        return SHUT if inside or _named(names, COMMENT_WORD) or _named(names, ADVERT_WORD) else -1
    return outer


def grow(rows: np.ndarray, truth: np.ndarray) -> tuple | float:
    """A decision tree: (feature, limit, tree up to the limit, tree above it), or the share of kept rows in a leaf."""
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(s.sum() * truth[s].mean() * (1 - truth[s].mean()) for s in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(limit), low
    if truth.min() == truth.max() or best is None:
        return float(truth.mean())
    _, feature, limit, low = best
    return feature, limit, grow(rows[low], truth[low]), grow(rows[~low], truth[~low])


@cache
def tree() -> tuple | float:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1])


def is_main(features: tuple[float, ...]) -> bool:
    node = tree()
    while isinstance(node, tuple):
        feature, limit, low, high = node
        node = low if features[feature] <= limit else high
    return node >= 0.5


def main_text(html: str | None) -> str:
    """The page's article text, one block a line; on a page with an article element, only what stands in one."""
    found = blocks(html)
    marked = any(b.place > 0 for b in found)
    edge = Block("", 0, 0.0, 0)
    around = [edge, *found, edge]
    return "\n".join(
        b.text
        for before, b, after in zip(around, found, around[2:])
        if (b.place > 0 or not marked)
        and is_main((b.words, b.links, before.words, before.links, after.words, after.links, b.place))
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    A null or empty page has an empty text.  Repeated rows come back each; an empty table
    gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
