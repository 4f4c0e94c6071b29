"""Main text of web pages by two passes over their text blocks.

The page is cut into blocks at block-level tags. First every block is judged
alone: by its share of stop words, its length and the share of its text that is
link text, it is text, boilerplate, or can't be told. Then each undecided
block takes the label of its nearest decided neighbours: between text it is
text, and at a border the neighbour decides that shares more of the enclosing
elements, or else the one fewer blocks away.

Elements that never hold an article's text (menus, page headers, footers,
sidebars, forms, adverts, notices, reader comments) are boilerplate from the
start, whatever they read like. Where a page marks its article, blocks outside
it are boilerplate and running text inside it needs no stop words. An article
inside a wrapper with a telling class name is judged afresh, and counts unless
the page has running text in an article with fewer such wrappers.

The stop words are those of four languages. Text in another script, and pages
most of whose long text has few of them, are judged by length and links alone.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have in is it not of on or that the this to was were which with
als am auf aus bei das dem den der des die ein eine er es für hat im ist mit nicht sich sie und von war wie zu
au aux avec ce cette dans de des du elle en est et il la le les ne pas par plus pour que qui sont sur un une
al con del el ella en es esta la las lo los más no para pero por que se sin su sus un una y
""".split())
STOP_SHARE = 0.2
LONG_BLOCK = 70
MOST_LINK_SHARE = 0.5
# Letters of scripts that none of the stop words is written in, and those that say as much as two others.
OTHER_SCRIPT = re.compile("[\u0370-\u1dff\u2c00-\u2dff\u3040-\ud7ff\uf900-\ufdff\U00010000-\U0001efff\U00020000-\U0003ffff]")
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3\uf900-\ufaff\U00020000-\U0003ffff]")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*+)(?:>|\Z)""",
                 re.DOTALL | re.VERBOSE)
# Elements whose content is no text at all.
RAW = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE)
       for name in ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object")}
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog button head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words of class and id names that mark boilerplate; in an article element only the second list does.
# A name like has-sidebar tells what else the page has.
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*
    |banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|menu|nav|navbar|navigation|breadcrumbs?|sidebar
    |footer|header|comments?|disqus|share|sharing|social|related|login|signup|search|widget|toolbar|pagination
    |complementary|contentinfo)(?![a-z])""", re.IGNORECASE | re.VERBOSE)
NAMED_ARTICLE = re.compile(r"""(?:class|id)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert[a-z]*|sponsored|promo|comments?|related
    |teaser)(?![a-z])""", re.IGNORECASE | re.VERBOSE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block-level tags, and where it stands."""

    tag: str
    boilerplate: bool
    in_article: bool
    wrappers: int
    # How many open elements it shares with the block before.
    shared: int
    parts: list[str] = field(default_factory=list)
    link_characters: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())



@dataclass(frozen=True)
class Place:
    """What the open elements say about the text in them."""

    # Boilerplate for good, or by a class name that an article inside can overrule.
    never_text: bool = False
    named: bool = False
    in_article: bool = False
    # Overruled class names.
    wrappers: int = 0

    @property
    def boilerplate(self) -> bool:
        return self.never_text or self.named

    def inside(self, name: str, attributes: str) -> Place:
        article = name in ("article", "main")
        never = (name in BOILERPLATE or name == "header" and not self.in_article
                 or bool(attributes) and name not in ("html", "body", "main") and bool(HIDDEN.search(attributes)))
        named = (bool(attributes) and name not in ("html", "body", "main")
                 and bool((NAMED_ARTICLE if name == "article" else NAMED).search(attributes)))
        return Place(self.never_text or never, named or self.named and not article, self.in_article or article,
                     self.wrappers + (self.named and article))


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order, those without text included."""
    # Open elements and what they say so far.
    stack = [("", Place())]
    blocks = [Block("", False, False, 0, 0)]
    links, at, lowest = 0, 0, 1

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            blocks[-1].link_characters += len(text) if links else 0

    while match := TAG.search(page, at):
        add(page[at: match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not match["close"]:
                end = RAW[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            links = 0 if match["close"] else 1
        if name == "br":
            add(" ")
        inline = name in INLINE
        if match["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    lowest = min(lowest, depth)
                    break
        elif name not in EMPTY:
            if not inline and stack[-1][0] == "p":
                stack.pop()
                lowest = min(lowest, len(stack))
            place = stack[-1][1].inside(name, match["attributes"])
            # Inline elements matter only where they start boilerplate, such as a hidden span.
            if not inline or place.boilerplate != stack[-1][1].boilerplate:
                stack.append((name, place))
        place = stack[-1][1]
        if not inline or blocks[-1].boilerplate != place.boilerplate:
            if not inline:
                links = 0
            blocks.append(Block(name if not match["close"] else "", place.boilerplate, place.in_article, place.wrappers, lowest))
            lowest = len(stack)
    add(page[at:])
    return blocks


def _length(text: str) -> int:
    """Characters, those of Chinese, Japanese and Korean counted twice."""
    return len(text) + (0 if text.isascii() else len(WIDE.findall(text)))


def _stop_share(text: str) -> float | None:
    """The share of stop words; None for a text in a script without any."""
    if not text.isascii() and 2 * len(OTHER_SCRIPT.findall(text)) > sum(map(str.isalpha, text)):
        return None
    words = text.lower().split()
    return sum(w in STOP_WORDS for w in words) / len(words)


def _nearest(labels: list[bool | None], shared: list[float]) -> list[tuple[int, bool, float]]:
    """For each block the last decided one before it: blocks away, label, elements shared."""
    out, away, label, inside = [], 0, False, math.inf
    for own, joint in zip(labels, shared, strict=True):
        away, inside = away + 1, min(inside, joint)
        out.append((away, label, inside))
        if own is not None:
            away, label, inside = 0, own, math.inf
    return out


def main_text(page: str) -> str:
    """The article's blocks, one per line."""
    blocks, shared, lowest = [], [], math.inf
    for block in blocks_of(page):
        lowest = min(lowest, block.shared)
        if text := block.text:
            blocks.append((block, text))
            shared.append(lowest)
            lowest = math.inf
    if not blocks:
        return ""
    lengths = [_length(t) for _, t in blocks]
    link_shares = [b.link_characters / len(t) for b, t in blocks]
    stop_shares = [_stop_share(t) for _, t in blocks]
    running = [not b.boilerplate and n >= LONG_BLOCK and links <= MOST_LINK_SHARE
               for (b, _), n, links in zip(blocks, lengths, link_shares, strict=True)]
    in_articles = [(not long, b.wrappers) for (b, _), long in zip(blocks, running, strict=True)
                   if b.in_article and not b.boilerplate]
    marked = bool(in_articles)
    most_wrappers = min(in_articles)[1] if marked else 0
    # Whether the stop words are those of the page's language.
    known = [(n, share >= STOP_SHARE) for n, share, long in zip(lengths, stop_shares, running, strict=True)
             if long and share is not None]
    fitting = 2 * sum(n for n, fits in known if fits) >= sum(n for n, _ in known)
    labels: list[bool | None] = []
    for (block, _), length, link_share, stop_share in zip(blocks, lengths, link_shares, stop_shares, strict=True):
        if block.boilerplate or marked and (not block.in_article or block.wrappers > most_wrappers):
            labels.append(False)
        elif link_share > MOST_LINK_SHARE:
            labels.append(None)
        elif marked:
            labels.append(True)
        elif length < LONG_BLOCK:
            labels.append(None)
        elif stop_share is None or not fitting or stop_share >= STOP_SHARE:
            labels.append(True)
        else:
            labels.append(None)
    # Nearest decided block before and after each one: distance, label and shared elements.
    # The page's ends count as boilerplate that shares what all blocks do.
    common = min(shared[1:], default=0)
    before, after = _nearest(labels, [common, *shared[1:]]), _nearest(labels[::-1], [common, *shared[:0:-1]])[::-1]
    kept = []
    for k, (block, text) in enumerate(blocks):
        label = labels[k]
        if link_shares[k] > MOST_LINK_SHARE and block.tag in ("li", "td", "div", "ul") and not marked:
            # A list of links is a menu, unless it is in a marked article. It says nothing about the text beside it.
            label = False
        elif label is None:
            (a, left, inside_left), (b, right, inside_right) = before[k], after[k]
            if left == right or inside_left != inside_right:
                label = left if inside_left > inside_right else right
            else:
                # A heading belongs to what follows it; a tie at a border is boilerplate.
                label = right if block.tag in HEADINGS else left if a < b else right and b < a
        if label:
            kept.append(text)
    return "\n".join(kept)


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the html, plus ``text`` (empty if the page has none) and ``n_chars``.

    Null and empty pages have an empty text. Repeated rows are read alike; a
    column that is already called text or n_chars is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=[*others, "text"])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*others).schema]
    return (pages.select(html_col, *others).mapInArrow(extracted, ", ".join([*types, "text string"]))
            .withColumn("n_chars", F.length("text").cast("long")))
