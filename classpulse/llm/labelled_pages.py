"""Labelled web pages, composed at random from common page layouts, to train text extraction on.

The pages are made up: words are random syllables, and only their structure
resembles that of real sites.
"""

from __future__ import annotations

import random

#: Names that sites give to the parts of a page, by part.
NAMES = {
    "page": "page wrapper container site layout inner row col",
    "content": "content post entry body story text main article single prose markdown",
    "header": "header masthead top bar branding logo banner hero",
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs tabs toc links pagination pager",
    "notice": "cookie notice consent gdpr alert popup modal overlay banner message warning paywall disclaimer",
    "advert": "ad ads advert advertisement adslot sponsored sponsor promo promotion banner",
    "aside": "sidebar widget rail related recommended popular trending more tags share social author teaser",
    "form": "newsletter subscribe signup search login contact form",
    "comments": "comments comment replies reply respond responses discussion disqus thread feedback",
    "footer": "footer bottom copyright legal colophon credits",
}
SYLLABLES = "an ba ca de el fi go ha in jo ka lo mi na or pe qui ra se ti un ve wa xo ya zu".split()


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.html, self.labels = rng, [], []

    def words(self, least: int, most: int) -> str:
        n = self.rng.randint(least, most)
        return " ".join("".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(n))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(3, 18).capitalize() + "." for _ in range(self.rng.randint(1, most)))

    def text(self, tag: str, text: str, kept: bool, link: bool = False) -> None:
        self.html.append(f"<{tag}>" + (f'<a href="/x">{text}</a>' if link else text) + f"</{tag}>")
        self.labels.append(int(kept))

    def open(self, part: str, tags: str, named: float = 1.0) -> str:
        """Open an element of ``part``; with the chance ``named`` its name tells which part it is."""
        tag = self.rng.choice(tags.split())
        name = "-".join(self.rng.sample(NAMES[part].split(), self.rng.choice((1, 1, 2))))
        told = tag == "div" or self.rng.random() < named
        self.html.append(f'<{tag} {self.rng.choice(("class", "class", "id"))}="{name}">' if told else f"<{tag}>")
        return f"</{tag}>"

    def part(self, part: str) -> None:
        """A part of the page that isn't article text."""
        r = self.rng
        tags = {"header": "header div", "menu": "nav nav div ul", "aside": "aside aside div section", "form": "form form div", "footer": "footer footer div", "comments": "section div ol div", "advert": "div aside ins", "notice": "div div section"}[part]
        end = self.open(part, tags, 1.0 if part in ("comments", "advert", "notice") or tags == "ul" else 0.5)
        if part in ("menu", "aside") and r.random() < 0.7:
            self.html.append("<ul>")
            for _ in range(r.randint(2, 7)):
                self.text("li", self.words(1, 4), False, link=r.random() < 0.9)
            self.html.append("</ul>")
        elif part == "form":
            self.text("label" if r.random() < 0.1 else "p", self.words(2, 12), False)
        else:
            for _ in range(r.randint(1, 4 if part == "comments" else 2)):
                self.text(r.choice(("p", "div", "p", "h3") if part != "header" else ("h1", "div", "p", "h2")), self.sentences(4) if part != "header" else self.words(1, 5), False, link=r.random() < 0.2)
        self.html.append(end)

    def article(self) -> None:
        r = self.rng
        end = self.open("content", "article article main div section", 0.4)
        if r.random() < 0.8:
            self.text("h1", self.words(2, 10).capitalize() + r.choice(("", ".")), True)
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.72:
                self.text("p", self.sentences(6), True, link=r.random() < 0.04)
            elif kind < 0.8:
                self.text(r.choice(("h2", "h3")), self.words(1, 7), True)
            elif kind < 0.86:
                self.text(r.choice(("blockquote", "pre", "figcaption", "td", "div")), self.sentences(2), True)
            elif kind < 0.92:
                self.html.append("<ul>")
                for _ in range(r.randint(2, 5)):
                    self.text("li", self.words(1, 14), True, link=r.random() < 0.1)
                self.html.append("</ul>")
            else:
                self.part(r.choice(("advert", "aside", "form", "notice")))
        if r.random() < 0.15:
            self.part("comments")
        self.html.append(end)


def labelled_pages(count: int = 700, seed: int = 1) -> list[tuple[str, list[int]]]:
    """``count`` pages with a label for each text block: 1 for article text, 0 for all else."""
    rng, out = random.Random(seed), []
    for _ in range(count):
        page = _Page(rng)
        if rng.random() < 0.04:  # text without a layout
            out.append((page.sentences(5), [1]))
            continue
        wraps = [page.open("page", "div div section") for _ in range(rng.randint(0, 2))]
        before = [p for p in ("notice", "header", "menu", "advert", "aside", "form") if rng.random() < 0.45]
        after = [p for p in ("aside", "advert", "comments", "form", "menu", "notice", "footer") if rng.random() < 0.45]
        outer = page.open("content", "main div") if rng.random() < 0.3 else ""
        for part in before:
            page.part(part)
        page.article()
        for part in after:
            page.part(part)
        out.append(("".join([*page.html, outer, *reversed(wraps)]), page.labels))
    return out
