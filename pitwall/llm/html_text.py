"""Main text of web pages by two passes over their blocks.

The first pass labels each block from what it is made of: where it stands in the page, how much of it
is links, how long it is and how many common function words it has. Short blocks say too little about
themselves, so the second pass labels them by the decided blocks around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.store import small, unused

#: A comment, an element whose content is no text, a tag, or a declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b(?:"[^"]*"|'[^']*'|[^>"'])*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Tags that stay within a block; br and table cells part words.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
UNCLOSED = frozenset("dd dt li option tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("aside button dialog footer head header menu nav".split())

#: Words in the class, id or role of an element that is probably not part of the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer gdpr legal masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promotion related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "a and are as at be by for from have he in is it not of on or that the this to was were with you "
    "au aux ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une "
    "als auch auf das dem den der die ein eine es für im ist mit nicht sich sie und von war zu "
    "al como con del el los las lo más no para por se su una y "
    "che di gli il non per sono um uma com não os dos het een van dat op te zijn".split()
)


@dataclass
class Block:
    text: str
    linked: int  #: characters inside links
    inside: bool  #: within an article element
    aside: bool  #: within an element that is not part of the article
    heading: bool


@dataclass(frozen=True)
class Place:
    """Where a text stands in the page."""

    inside: bool = False
    aside: bool = False
    heading: bool = False
    named: int = -1  #: the innermost element around it whose name speaks against it


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without white space around them; empty ones are left out.

    An element's name is a hint only: site software also names articles after their topics, and whole
    pages after their layout. It is disregarded if the element holds half or more of the page's text that reads
    like an article, or its main title.
    """
    found: list[Block] = []
    titles: list[bool] = []  # of each block: whether it is a title of the first rank
    named: list[int] = []  # of each block: its place's named element
    around: list[int] = []  # of each named element: the next one around it
    parts: list[str] = []
    linked = 0
    in_link = False
    place = Place()
    opened: list[tuple[str, Place]] = []  # open elements, with the place outside each
    count: Counter[str] = Counter()
    inline, depth, level = "", 0, 0  # a named inline element, how deep in its kind, and the open elements around it
    outside = place

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, place.inside, place.aside, place.heading))
            named.append(place.named)
            titles.append(count["h1"] > 0)
        parts, linked = [], 0

    def leave() -> str:
        nonlocal place, inline
        name, place = opened.pop()
        count[name] -= 1
        if len(opened) < level:
            inline = ""
        return name

    def within_named() -> Place:
        around.append(place.named)
        return replace(place, named=len(around) - 1)

    at = 0
    for tag in MARKUP.finditer(page):
        if at < tag.start():
            parts.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        ends = bool(tag[2])
        void = tag[4].endswith("/") or name in VOID
        if name in INLINE:
            if name == "a":
                in_link = not ends
            elif name in ("br", "td", "th"):
                parts.append(" ")
            if void:
                continue
            if inline:
                depth += (name == inline) * (-1 if ends else 1)
                if not depth:
                    close()
                    inline, place = "", outside
            elif not ends and tag[4] and names(tag[4]):
                close()
                inline, depth, level, outside = name, 1, len(opened), place
                place = within_named()
            continue
        close()
        in_link = False
        if ends:
            while count[name] and leave() != name:
                pass
        elif name == "body":
            while opened:
                leave()
        elif not void and name != "html":
            if opened and (opened[-1][0] in ("p", "head") or opened[-1][0] == name and name in UNCLOSED):
                leave()
            opened.append((name, place))
            count[name] += 1
            if name in MAIN:
                # Its own name counts only where the elements around it say the same, as in a list of comments.
                if not (place.aside or place.named >= 0) or not names(tag[4], first=True):
                    place = Place(inside=True)
            elif name in ASIDE and not (name == "header" and place.inside):
                place = replace(place, aside=True)
            elif name in HEADINGS:
                place = replace(place, heading=True)
            elif name == "form" or tag[4] and names(tag[4]):
                place = within_named()
    if at < len(page):
        parts.append(page[at:])
    close()

    whole, own, titled = 0, [0] * len(around), [False] * len(around)  # article text of the page and in each named element
    for block, k, main in zip(found, named, titles, strict=True):
        size = len(block.text) * (not block.aside and reads_like_article(block))
        whole += size
        while k >= 0:
            own[k], titled[k], k = own[k] + size, titled[k] or main and not block.aside, around[k]
    holds = [not titled[k] and (not own[k] or 2 * own[k] < whole) for k in range(len(around))]
    for k, outer in enumerate(around):
        holds[k] = holds[k] or outer >= 0 and holds[outer]
    for block, k in zip(found, named, strict=True):
        block.aside = block.aside or k >= 0 and holds[k]
    return found


def names(attributes: str, first: bool = False) -> bool:
    """Whether a class, an id or a role hints, or hints with its first word, that an element is not part of the article."""
    for values in NAMED.findall(attributes):
        for value in "".join(values).lower().split():
            parts = re.split(r"[^a-z]+", value)
            if parts[0] not in ("has", "with", "no") and not ASIDE_NAMES.isdisjoint((parts[0], parts[0 if first else -1])):
                return True
    return False


def common_words(text: str) -> float:
    """The share of frequent function words."""
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def reads_like_article(block: Block) -> bool:
    """Whether a block is long, has few links and many function words."""
    size = len(block.text)
    return size >= 200 and block.linked < 0.2 * size and common_words(block.text) >= 0.15


def decide(block: Block) -> bool | None:
    """Whether a block is main text, from itself alone; None if it says too little."""
    if block.aside:
        return False
    size = len(block.text)
    links = block.linked / size
    if links > 0.5:
        return None if block.heading else False
    if block.heading or size < (40 if block.inside else 80):
        return None
    if common_words(block.text) >= (0.1 if block.inside else 0.15) or size >= 200 and links < 0.2:
        return True
    return None if links < 0.2 else False  # it may be in a language whose function words are not known


def main_text(page: str | None) -> str:
    """The main text's blocks, one to a line; empty for a page without any."""
    found = blocks(page or "")
    labels = [decide(b) for b in found]
    # Links that an article's own blocks surround belong to it.
    start = 0
    while start < len(found):
        end = start
        while end < len(found) and labels[end] is False and found[end].inside and not found[end].aside:
            end += 1
        if 0 < start < end < len(found) and labels[start - 1] and labels[end]:
            labels[start:end] = [True] * (end - start)
        start = end + 1
    kept, start = [], 0
    while start < len(found):
        end = start
        while end < len(found) and labels[end] is None:
            end += 1
        kept += undecided(found, labels, start, end)
        if end < len(found) and labels[end]:
            kept.append(found[end].text)
        start = end + 1
    return "\n".join(kept)


def undecided(found: list[Block], labels: list[bool | None], start: int, end: int) -> list[str]:
    """Those texts of a run of undecided blocks that are main text by the decided ones before and after it.

    A heading goes with what follows it. Within an article element short texts are left out only
    between two rejected blocks, and only if the whole run is short.
    """
    before = labels[start - 1] if start else None
    after = labels[end] if end < len(found) else None
    size = sum(len(b.text) for b in found[start:end] if b.inside and not b.heading)
    kept: list[str] = []
    follows = after if end < len(found) and (found[end].inside or not found[end - 1].inside) else None
    for k in range(end - 1, start - 1, -1):
        block = found[k]
        if block.heading:
            label = follows if follows is not None else before is not False or block.inside
        elif block.inside:
            walled = before is after is False and found[start - 1].inside and found[end].inside
            label = not walled or size >= 80
        elif before is None or after is None:
            label = before is not False and after is not False
        else:  # of two equally near ones either will do
            nearer = (k - start) - (end - 1 - k)
            label = before and nearer <= 0 or after and nearer >= 0
        if label:
            kept.append(block.text)
        if not block.heading:
            follows = bool(label)
    return kept[::-1]


def extract(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the html column of a table by text, the page's main text; other columns stay.

    Beside another column named text, the new one is text_. A null or empty page has an empty text. Nothing is cut off or left out for its size.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = pa.array([main_text(page) for page in batch[column].to_pylist()], pa.string())
            at = batch.schema.get_field_index(column)
            yield batch.set_column(at, pa.field(added, pa.string()), texts)

    added = unused("text", [c for c in pages.columns if c != column])
    schema = ", ".join(f"`{added if f.name == column else f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(read, schema)
