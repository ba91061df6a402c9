"""Cuts an HTML page into leaf blocks: runs of text that no block-level tag interrupts."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# One alternative per kind of markup.  A quote opens a value only directly after an equals sign.  What
# never ends reaches to the end of the page, so that no part of a page is searched twice.
_TAG = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
  | <[!?][^>]*+(?:>|\Z)
  | <(/?)([a-zA-Z][^\s/>]*+)
    ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)
    (>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"(?<![^\s/\"'])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript svg iframe object select textarea head title".split())
_RAW = frozenset("script style textarea title".split())
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)|\Z", re.I) for tag in _RAW}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# What can stand in a head; any other opening tag, or text, ends a head that is still open.
_IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag of the key ends an open element of the value.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}


class Block(NamedTuple):
    """Text of a leaf block, the part of it inside links, its block-level ancestors' tags with the innermost of
    them, and the words in the class, id and role of all ancestors."""

    text: str
    link_chars: int
    tags: frozenset[str]
    parent: str
    names: frozenset[str]


class _Ancestors:
    """The open elements, with running counts of what they are, so that no block looks through all of them."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[str] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()
        self.hidden = 0

    def open(self, tag: str, names: frozenset[str]) -> None:
        self.stack.append((tag, names))
        self.tags[tag] += 1
        self.names.update(names)
        self.hidden += tag in HIDDEN
        if tag not in INLINE:
            self.blocks.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost element of this tag and all inside it; nothing if there is none."""
        while self.tags[tag]:
            last, names = self.stack.pop()
            self.tags[last] -= 1
            self.hidden -= last in HIDDEN
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
            if last not in INLINE:
                self.blocks.pop()
            if last == tag:
                return

    def block(self, text: str, linked: int) -> Block:
        tags = frozenset(t for t, n in self.tags.items() if n and t not in INLINE)
        return Block(text, min(linked, len(text)), tags, self.blocks[-1] if self.blocks else "", frozenset(self.names))


def leaf_blocks(html: str | None) -> list[Block]:
    """The non-empty leaf blocks of a page in order; none for null or empty html.

    Character references are decoded and white space becomes single spaces.  Unclosed and
    stray tags are tolerated; a ``<`` that opens no tag is text, and so is the rest of the
    page from a tag that never ends.
    """
    html = html or ""
    found: list[Block] = []
    around = _Ancestors()
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(around.block(text, linked))
            parts.clear()
        linked = 0

    while True:
        match = _TAG.search(html, at)
        if match and match[2] and not match[4]:
            match = None
        piece = html[at:match.start() if match else len(html)]
        if around.hidden and around.stack[-1][0] == "head" and piece.strip():
            around.close("head")
        if piece and not around.hidden:
            parts.append(piece)
            linked += len(piece) if around.tags["a"] else 0
        if not match:
            flush()
            return found
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if around.tags["head"] and not match[1] and tag not in _IN_HEAD and (tag == "body" or around.stack[-1][0] == "head"):
            around.close("head")
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if match[1]:
            around.close(tag)
            continue
        if tag not in INLINE:  # a block-level tag ends an open paragraph and what is open inside it
            ended = _ENDS.get(tag, frozenset()) | {"p"}
            for open_tag, _ in around.stack[:-9:-1]:
                if open_tag in ended:
                    around.close(open_tag)
                    break
                if open_tag not in INLINE:
                    break
        if tag in VOID or match[3].endswith("/"):
            continue
        if tag in _RAW:
            at = _RAW_ENDS[tag].search(html, at).end()
            continue
        around.open(tag, frozenset(w for m in _NAMES.finditer(match[3]) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())))
