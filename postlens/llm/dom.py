"""Reads a web page into a tree of its block elements, with the features that tell main text from the rest.

Inline elements belong to the block that holds them.  Scripts, styles, comments and
other parts that a browser does not show as text are left out.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

FEATURES = 1 << 14

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that make no block of their own.
PAGE_TAGS = {"html", "head", "body"}
# Elements left out with all they hold.  In the first group only the end tag ends the element; the others are ignored without one.
PLAIN = set("script style title textarea iframe".split())
HIDDEN = PLAIN | set("noscript template svg select button".split())
# What an opening tag closes, and the elements that keep it from closing more.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH = ({"p"}, {"table", "td", "th"})

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)>?|<[!?/][^>]*>?""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MARK = re.compile(r'\bdata-main="([01])"')
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?。](?:\s|$)")


def _names_and_mark(attributes: str) -> tuple[str, int | None]:
    mark = _MARK.search(attributes)
    return " ".join(_NAMES.findall(attributes)), int(mark[1]) if mark else None


@dataclass
class Page:
    """Blocks in page order, each after its parent, and pieces of text with the block that holds them.

    The first block is the page's body, which every page has.  ``marks`` holds the labels that pages to learn from carry in ``data-main``.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])
    marks: list[int | None] = field(default_factory=lambda: [None])
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)

    def text(self, keep) -> str:
        """The text of the blocks for which ``keep`` is true; blocks are joined by one space, as is white space in them."""
        return " ".join("".join(text for block, text, _ in self.pieces if keep[block]).split())


def parse_page(source: str) -> Page:
    """The tree of a page's blocks; unclosed, misplaced and unknown tags are accepted."""
    page, stack, at, in_link = Page(), [0], 0, False
    # How many blocks of each tag are open, and hidden elements that no longer end.
    opened, endless = Counter(), set()

    def close(tags: set[str], until: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in tags:
                opened.subtract(page.tags[block] for block in stack[depth:])
                del stack[depth:]
            if tag in tags or tag in until:
                return

    while at < len(source):
        token = _TOKEN.search(source, at)
        text = source[at : token.start() if token else len(source)]
        if text:
            page.pieces.append((stack[-1], html.unescape(text), in_link))
        if token is None:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        if not tag or tag in INLINE:
            continue
        # A space on both sides parts the block from its neighbours.
        page.pieces.append((stack[-1], " ", False))
        if tag in PAGE_TAGS:
            if tag == "body" and not token["end"]:
                page.names[0], page.marks[0] = _names_and_mark(token["rest"])
        elif token["end"]:
            close({tag}, set())
        elif tag in HIDDEN:
            end = None if tag in endless else re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
            if end:
                at = end.end()
            elif tag in PLAIN:
                break
            else:
                endless.add(tag)
        elif tag not in VOID:
            in_link = False
            close(*CLOSES.get(tag, PARAGRAPH))
            names, mark = _names_and_mark(token["rest"])
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.names.append(names)
            page.marks.append(mark)
            stack.append(len(page.tags) - 1)
            opened[tag] += 1
        page.pieces.append((stack[-1], " ", False))
    return page


def _level(value: float, *steps: float) -> int:
    return bisect_right(steps, value)


@lru_cache(1 << 16)
def _feature_numbers(tag: str, names: str, on_top: bool, links: int, own: int, total: int, sentences: int, share: int) -> tuple[int, ...]:
    words = {w.lower() for w in _NAME_WORD.findall(names)}
    seen = {
        "always",
        f"tag {tag}",
        f"named {bool(words)}",
        f"tag {tag} on top {on_top}",
        f"links {links}",
        f"own text {own}",
        f"all text {total} sentences {sentences}",
        f"share {share}",
        *(f"name {w}" for w in words),
    }
    return tuple(crc32(s.encode()) % FEATURES for s in sorted(seen))


def block_features(page: Page) -> list[tuple[int, ...]]:
    """Feature numbers of every block: its tag, the words of its class and id, and how its text looks."""
    n = len(page.tags)
    own, linked, sentences = [0] * n, [0] * n, [0] * n
    for block, text, in_link in page.pieces:
        size = len(text.strip())
        if size:
            own[block] += size
            linked[block] += size * in_link
            sentences[block] += len(_SENTENCE_END.findall(text))
    total = own.copy()
    for block in range(n - 1, 0, -1):
        up = page.parents[block]
        total[up] += total[block]
        linked[up] += linked[block]
        sentences[up] += sentences[block]
    return [
        _feature_numbers(
            page.tags[block],
            page.names[block],
            page.parents[block] == 0,
            _level(linked[block] / max(total[block], 1), 0.01, 0.3, 0.7),
            _level(own[block], 1, 30, 120),
            _level(total[block], 1, 100, 500),
            _level(sentences[block], 1, 3),
            _level(total[block] / max(total[0], 1), 0.1, 0.5),
        )
        for block in range(n)
    ]
