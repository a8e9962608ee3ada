"""Web pages as trees of elements and the text blocks in them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# One tag, comment or declaration. What isn't closed goes on to the end of the page.
_TAG = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)"
    r"|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+)?|[^>=]++)*+)(?:>|\Z))",
    re.S,
)
_NAMES = re.compile(r"(?:^|[\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]+))", re.I)
_LINK = re.compile(r"(?:^|[\s\"'/])href\s*=", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page. That of the raw ones holds no tags.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript", "xmp"}
HIDDEN = {"head", "template", "svg", "math", "canvas", "object", "select", "datalist", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# What an opening tag ends, up to the nearest element that holds both.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
}
_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}


class Node(NamedTuple):
    """An element, or a text block with the tag `#text`.

    `words` are those of class, id and role. A block has its text as written, the number of its
    characters in links, and the number of the paragraph that it is part of.
    """

    parent: int
    tag: str
    words: tuple[str, ...] = ()
    text: str = ""
    linked: int = 0
    paragraph: int = 0


class _Tree:
    def __init__(self):
        self.nodes = [Node(-1, "#page")]
        self.stack = [("#page", 0)]
        self.open: Counter[str] = Counter()
        self.run: list[tuple[str, bool]] = []
        self.paragraph = 0
        self.link = False
        self.hidden = 0

    def say(self, text: str) -> None:
        if text and not self.hidden:
            self.run.append((text, self.link))

    def end_run(self) -> None:
        """The text since the last node becomes a block."""
        if self.run:
            text = "".join(t for t, _ in self.run)
            if text.strip() or self.nodes[-1].paragraph == self.paragraph:
                linked = sum(len(t) for t, link in self.run if link)
                self.nodes.append(Node(self.stack[-1][1], "#text", (), text, linked, self.paragraph))
            self.run = []

    def pop_to(self, size: int) -> None:
        while len(self.stack) > size:
            name, _ = self.stack[-1]
            if name not in INLINE or self.stack[-1][1] != self.stack[-2][1]:
                self.end_run()
            self.paragraph += name not in INLINE
            self.stack.pop()
            self.open[name] -= 1
            self.hidden -= name in HIDDEN

    def nearest(self, names: set[str], within: set[str]) -> int | None:
        """The place of the innermost open element of `names` that isn't outside one of `within`."""
        if any(self.open[n] for n in names):
            for at in range(len(self.stack) - 1, 0, -1):
                if self.stack[at][0] in names:
                    return at
                if self.stack[at][0] in within:
                    break
        return None

    def start(self, name: str, attributes: str) -> None:
        if name == "br":
            return self.say("\n")
        inline = name in INLINE
        if not inline:
            for names, within in filter(None, (({"p"}, {"td", "th", "table", "button"}), _SIBLINGS.get(name))):
                if (at := self.nearest(names, within)) is not None:
                    self.pop_to(at)
            self.end_run()
            self.paragraph += 1
        if name == "a":
            self.link = bool(_LINK.search(attributes))
        if name in VOID:
            return None
        words = tuple(w.lower() for found in _NAMES.findall(attributes) for w in _WORDS.findall("".join(found))) if attributes else ()
        node = self.stack[-1][1]
        if not inline or words:
            self.end_run()
            self.nodes.append(Node(node, name, words))
            node = len(self.nodes) - 1
        self.stack.append((name, node))
        self.open[name] += 1
        self.hidden += name in HIDDEN
        return None

    def end(self, name: str) -> None:
        if name == "a":
            self.link = False
        if self.open[name]:
            at = len(self.stack) - 1
            while self.stack[at][0] != name:
                at -= 1
            # A stray end of an inline element doesn't end the blocks around it.
            if name not in INLINE or all(n in INLINE for n, _ in self.stack[at:]):
                self.pop_to(at)


def parse(html: str | None) -> list[Node]:
    """The nodes of a page, parents before children and text in page order; the first is the page."""
    html, tree, at = html or "", _Tree(), 0
    while tag := _TAG.search(html, at):
        tree.say(unescape(html[at : tag.start()]))
        at = tag.end()
        if name := (tag["name"] or "").lower():
            if tag["end"]:
                tree.end(name)
            elif name in RAW:
                end = _END[name].search(html, at)
                at = end.start() if end else len(html)
            else:
                tree.start(name, tag["attributes"])
    tree.say(unescape(html[at:]))
    tree.end_run()
    return tree.nodes
