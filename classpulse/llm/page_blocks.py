"""Text blocks of a web page with the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_OTHER = r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|"
_PLAIN = r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"
_TOKEN = re.compile(_OTHER + r"<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|" + _PLAIN, re.S)
#: The same for pages in which a quote isn't closed.
_UNQUOTED = re.compile(_OTHER + r"(?!)()()()|" + _PLAIN, re.S)
#: Elements inside one another that are told apart; deeper ones count as part of the last.
DEPTH = 1024
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose text is never shown as part of a page's body.
HIDDEN = frozenset("script style head title noscript template svg iframe object textarea select option button".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "iframe", "noscript")}
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; any other one, and text, ends a head whose end tag is left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
#: Elements in which, and in whose content, a slash at the end of a start tag closes the element.
FOREIGN = frozenset("svg math".split())
_SELF_CLOSED = re.compile(r"""(?<!=)(?:^|[\s"']|(?:^|\s)[^\s"'=]+)/\Z""")
#: Elements that a new one of the same kind ends.
REPEATED = frozenset("p li dt dd tr td th option".split())
#: Elements beyond which an open paragraph or list item isn't ended.
GROUPS = frozenset("div section article main aside nav form body header footer".split())
OUTER = GROUPS | frozenset("ul ol dl table blockquote".split())


@dataclass
class Block:
    """White space in ``text`` is single; ``around`` has tags and the words of their class, id and role.

    ``near`` has those of the closest element that groups blocks.
    """

    text: str
    around: frozenset[str]
    near: frozenset[str]
    linked: int


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in page order. Inline elements don't end a block; broken markup never fails.

    The page is read once from start to end, so the time grows with its length only.
    """
    html, out, at = html or "", [], 0
    stack: list[tuple[str, frozenset[str], frozenset[str]]] = [("", frozenset(), frozenset())]
    text: list[str] = []
    linked = 0
    _, around, near = stack[-1]
    token, last, known = _TOKEN, html.rfind(">"), Counter()

    def leave(k: int) -> None:
        known.subtract(x[0] for x in stack[k:])
        del stack[k:]

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined and "hidden" not in around:
            out.append(Block(joined, around, near, linked))
        text.clear()
        linked = 0

    while True:
        # Behind the last end of a tag there is text, or a comment that isn't closed.
        found = token.search(html, at) if at <= last else None
        run = html[at : found.start()] if found else html[at:].partition("<!--")[0]
        if run:
            if stack[-1][0] == "head" and not run.isspace():
                close()
                leave(len(stack) - 1)
            if not text:
                _, around, near = stack[-1]
            text.append(run)
            if any(x[0] == "a" for x in stack[-3:]):
                linked += len(run)
        if not found:
            close()
            return out
        at = found.end()
        if found[5]:
            token = _UNQUOTED
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        if found[1] or found[4]:
            if known[tag]:
                leave(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            close()
            leave(len(stack) - 1)
        if tag in VOID:
            continue
        named = found[3] or found[6] or ""
        if named.endswith("/") and _SELF_CLOSED.search(named) and (tag in FOREIGN or any(x[0] in FOREIGN for x in stack)):
            continue
        if tag in REPEATED and known[tag]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    leave(k)
                    break
                if stack[k][0] in OUTER:
                    break
        names = {f".{w.lower()}" for m in _NAMED.finditer(named) for w in _WORD.findall(m[1] or m[2] or m[3] or "")}
        if len(stack) <= DEPTH:
            inside = stack[-1][1] | names | {tag} | ({"hidden"} if tag in HIDDEN else set())
            stack.append((tag, inside, frozenset(names | {tag}) if tag in GROUPS or names and tag in OUTER else stack[-1][2]))
            known[tag] += 1
        if tag in RAW:
            end = RAW[tag].search(html, at)
            # Beyond DEPTH the content has no element to hide it, so it is passed over with its end tag.
            at = len(html) if not end else end.start() if stack[-1][0] == tag else end.end()
