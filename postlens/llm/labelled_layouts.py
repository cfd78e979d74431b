"""Labelled web pages to learn from: common page layouts, filled with invented words.

Every part of a layout says whether it is main text.  Element and class names vary
as they do between sites, and are often missing, so that a model also learns from
the shape of the text and from the parts around it.  What the words say plays no part.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from string import ascii_lowercase

# Names that sites give to the parts of a page.
MAIN_NAMES = "content main article post entry story body text page-content post-content entry-content article-body main-content blog-post".split()
WRAPPER_NAMES = "wrapper container page row site layout outer inner col".split()
PARTS = {
    "menu": "nav menu navbar navigation main-menu top-menu breadcrumb breadcrumbs pagination links toc".split(),
    "header": "header site-header masthead topbar branding banner logo".split(),
    "footer": "footer site-footer bottom copyright colophon legal".split(),
    "sidebar": "sidebar aside widget widgets rail secondary related recommended popular trending more-stories".split(),
    "notice": "notice cookie cookie-banner consent gdpr alert message popup modal privacy".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner-ad adsense".split(),
    "form": "form newsletter subscribe signup search login search-form contact".split(),
    "comments": "comments comment comment-list discussion responses replies respond disqus reader-comments".split(),
    "share": "share social sharing share-buttons follow tags meta".split(),
}
PART_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}


class LayoutWriter:
    """Writes pages, marking main text by the attribute ``data-main``."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def _words(self, least: int, most: int) -> str:
        return " ".join("".join(self.random.choices(ascii_lowercase, k=self.random.randint(1, 11))) for _ in range(self.random.randint(least, most)))

    def _sentence(self, least: int, most: int) -> str:
        # Titles, table cells and junk do not end like sentences.
        return self._words(least, most) + self.random.choice([".", ".", ".", "?", "", " |"])

    def _paragraph(self) -> str:
        # Also main text has paragraphs of a word or two.
        return " ".join(self._sentence(1, 25) for _ in range(self.random.choice([1, 1, 2, 4, 8, 20])))

    def _element(self, tag: str, names: Sequence[str], inside: str, main: bool | None = None, named: float = 0.8) -> str:
        name = f' {self.random.choice(["class", "class", "id"])}="{self.random.choice(names)}"' if names and self.random.random() < named else ""
        mark = "" if main is None else f' data-main="{int(main)}"'
        return f"<{tag}{name}{mark}>{inside}</{tag}>"

    def _links(self) -> str:
        links = [f'<a href="/x">{self._words(1, 4)}</a>' for _ in range(self.random.randint(2, 9))]
        return f"<ul>{''.join(f'<li>{a}</li>' for a in links)}</ul>" if self.random.random() < 0.7 else " | ".join(links)

    def _part(self, kind: str) -> str:
        if kind in ("menu", "share"):
            inside = self._links()
        elif kind == "sidebar":
            inside = f"<h3>{self._sentence(1, 4)}</h3>" + self.random.choice([self._links(), f"<p>{self._paragraph()}</p>"])
        elif kind == "comments":
            reader = ["comment", "reply", "comment-body"]
            inside = f"<h3>{self._sentence(1, 3)}</h3>" + "".join(
                self._element(self.random.choice(["div", "div", "li", "li", "article"]), reader, f"<p>{self._paragraph()}</p>") for _ in range(self.random.randint(1, 5))
            )
        elif kind == "form":
            inside = f"<p>{self._sentence(2, 10)}</p><label>{self._sentence(1, 2)}</label><input name=q>"
        elif kind == "header":
            inside = self.random.choice([f"<h1>{self._sentence(1, 4)}</h1>", self._sentence(1, 6), self._links()])
        else:
            inside = self.random.choice([self._sentence(3, 20), f"<p>{self._sentence(3, 20)}</p>"])
        meaningful = kind in PART_TAGS and self.random.random() < 0.6
        # A part without a telling element has at least a telling name.
        return self._element(PART_TAGS[kind] if meaningful else "div", PARTS[kind], inside, False, 0.5 if meaningful else 1.0)

    def _main_blocks(self) -> list[str]:
        title = f"<h1>{self._sentence(2, 12)}</h1>"
        blocks = [self.random.choice([title, f"<header>{title}<p>{self._sentence(2, 8)}</p></header>", title, f"<p>{self._paragraph()}</p>"])]
        for _ in range(self.random.choice([0, 1, 1, 2, 4, 8, 14])):
            text = self._paragraph()
            blocks.append(
                self.random.choice(
                    [f"<p>{text}</p>"] * 8
                    + [f"<p>{text} <a href='/y'>{self._sentence(1, 4)}</a></p>", f"<h2>{self._sentence(1, 8)}</h2>", f"<blockquote><p>{text}</p></blockquote>"]
                    + [f"<ul><li>{text}</li><li>{self._sentence(1, 9)}</li></ul>", f"<table><tr><td>{self._sentence(1, 4)}</td><td>{text}</td></tr></table>"]
                    + [f"<div>{text}</div>", f"<figure><figcaption>{self._sentence(2, 9)}</figcaption></figure>", f"<pre>{text}</pre>", f"<section><h2>{self._sentence(1, 6)}</h2><p>{text}</p></section>"]
                )
            )
        return blocks

    def _main(self) -> tuple[str, bool]:
        """The main text, and whether it stands in the page's body without an element of its own."""
        kind = self.random.random()
        if kind < 0.12:
            return "<br>".join(self._paragraph() for _ in range(self.random.choice([1, 1, 3, 9]))), True
        blocks = self._main_blocks()
        if self.random.random() < 0.3:
            blocks.insert(self.random.randint(1, len(blocks)), self._part(self.random.choice(["advert", "share", "sidebar", "form"])))
        if self.random.random() < 0.2:
            blocks.append(self._part("comments"))
        if kind < 0.22:
            return "".join(b if "data-main" in b else b.replace(">", ' data-main="1">', 1) for b in blocks), False
        if kind < 0.4:
            blocks = [self.random.choice(["{}", "<p>{}</p>", "<p>{}</p>"]).format(self._paragraph()) for _ in range(self.random.choice([1, 1, 2, 3]))]
        tag = self.random.choice(["article", "article", "main", "div", "div", "section"])
        return self._element(tag, MAIN_NAMES, "".join(blocks), True, 0.4 if tag in ("article", "main") else 0.9), False

    def page(self) -> str:
        """One page; an element's ``data-main`` holds for all inside it, up to the next one."""
        main, bare = self._main()
        inside = [main]
        if self.random.random() < 0.85:
            before = [self._part(k) for k in ("header", "menu", "notice", "advert", "sidebar") if self.random.random() < 0.5]
            after = [self._part(k) for k in ("comments", "sidebar", "share", "form", "notice", "advert", "footer") if self.random.random() < 0.45]
            inside = [*before, main, *after]
        body = "".join(inside)
        if not bare and self.random.random() < 0.5:
            body = self._element("div", WRAPPER_NAMES, body)
        return f'<html><head><title>{self._sentence(1, 5)}</title></head><body data-main="{int(bare)}">{body}</body></html>'
