"""Text blocks and element subtrees of an HTML page.

Pages are read as they come: unclosed and stray tags, missing ends and markup
inside scripts do no harm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|iframe|svg)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that run along inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold a single block of text and end where the next block begins.
TEXT_BLOCKS = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 pre option td th tr caption".split())
EMPTY = frozenset("hr meta link base source track embed col area param".split())


@dataclass
class Element:
    """A container element; its blocks are ``first`` up to ``last``."""

    tag: str
    names: frozenset[str]
    parent: int
    first: int
    last: int = 0
    content: list[bytes] = field(default_factory=list)
    digest: bytes = b""


@dataclass
class Page:
    blocks: list[str]
    inside: list[int]  # the innermost container of each block
    elements: list[Element]
    names: list[frozenset[str]]  # of the paragraph, list item or cell that each block is


def _names(attributes: str) -> frozenset[str]:
    """Parts of the class names, id and role of an element."""
    return frozenset(n.lower() for groups in _NAMES.findall(attributes)
                     for n in re.split(r"[\s_-]+", "".join(groups)) if n)


def read_page(html: str | None) -> Page:
    """Cut a page into text blocks and the containers around them.

    Character references are decoded, white space within a block becomes one
    space and blocks without text are left out.  A container's digest covers
    its tag, names and all text and containers below it.
    """
    root = Element("", frozenset(), -1, 0)
    page = Page([], [], [root], [])
    open_now, parts, at, own = [0], [], 0, frozenset()
    html = html or ""

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            page.blocks.append(text)
            page.inside.append(open_now[-1])
            page.names.append(own)
            page.elements[open_now[-1]].content.append(text.encode("utf-8", "replace"))

    def close() -> None:
        element = page.elements[open_now.pop()]
        element.last = len(page.blocks)
        element.digest = blake2b(b"\0".join(
            [element.tag.encode(), " ".join(sorted(element.names)).encode(), *element.content]),
            digest_size=8).digest()
        if element.parent >= 0:
            page.elements[element.parent].content.append(element.digest)

    for found in _MARKUP.finditer(html):
        parts.append(html[at:found.start()])
        at = found.end()
        if found[3] is None:
            continue
        tag = found[3].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        own = _names(found[4]) if tag in TEXT_BLOCKS and not found[2] else frozenset()
        if tag in TEXT_BLOCKS or tag in EMPTY:
            continue
        if found[2]:
            if any(page.elements[i].tag == tag for i in open_now[1:]):
                while page.elements[open_now[-1]].tag != tag:
                    close()
                close()
            continue
        page.elements.append(Element(tag, _names(found[4]), open_now[-1], len(page.blocks)))
        open_now.append(len(page.elements) - 1)
    parts.append(html[at:])
    end_block()
    while open_now:
        close()
    return page
