"""Labelled pages for the main-text model: made-up pages of many layouts with their main text.

Pages are composed by rule from the parts that sites are made of. What a part is shows in its
element, in the words of its class or id, in its links, or only in where it stands.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Words that sites use in class and id names, by kind of part.
MAIN = "article articlebody body content copy entry main maincontent page post prose rich richtext single story text".split()
PARTS = {
    "menu": "breadcrumb breadcrumbs hamburger links menu nav navbar navigation pager pagination skip submenu tabs toc toolbar".split(),
    "header": "banner branding header hero logo masthead topbar tagline".split(),
    "footer": "bottom colophon copyright credits footer imprint legal".split(),
    "sidebar": "aside archive categories latest popular rail recent recommended related sidebar tagcloud trending widget widgets".split(),
    "notice": "alert announcement consent cookie cookies disclaimer gdpr modal newsletter notice notification overlay paywall popup privacy signup subscribe".split(),
    "advert": "ad ads adsense advert advertisement advertising advertorial dfp outbrain promo promoted promotion sponsor sponsored taboola".split(),
    "form": "contact form login newsletter poll register search searchbox signin".split(),
    "share": "buttons facebook follow like print rating share sharing social tools twitter".split(),
    "comments": "comment comments commentlist discussion disqus feedback guestbook replies reply respond responses reviews thread".split(),
}
_ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}
_NEUTRAL = "area block box c col container first inner item js l left list main module outer page right row section site top wrap wrapper".split()


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.said: list[str] = []

    def word(self) -> str:
        return "".join(self.draw.choice("aeiounrstlmd") for _ in range(self.draw.randint(2, 9)))

    def words(self, low: int, high: int) -> str:
        return " ".join(self.word() for _ in range(self.draw.randint(low, high))).capitalize()

    def sentences(self, most: int) -> str:
        return " ".join(self.words(3, 20) + self.draw.choice("...?!") for _ in range(self.draw.randint(1, most)))

    def links(self, low: int = 2, high: int = 9) -> str:
        found = [f'<a href="/{self.word()}">{self.words(1, 5)}</a>' for _ in range(self.draw.randint(low, high))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in found) + "</ul>" if self.draw.random() < 0.7 else " | ".join(found)

    def named(self, words: list[str], chance: float = 0.9) -> str:
        """A class or id made of one of `words` and words that say nothing; sometimes none."""
        if self.draw.random() > chance:
            return ""
        parts = [self.draw.choice(words), *self.draw.sample(_NEUTRAL, self.draw.choice([0, 0, 1, 1, 2]))]
        self.draw.shuffle(parts)
        return f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice("- _").join(parts)}"'

    def other(self, kind: str) -> str:
        """A part that isn't main text."""
        d = self.draw
        element = _ELEMENTS.get(kind)
        plain = d.choice(["div", "div", "section", "p" if kind in ("notice", "advert", "share") else "div"])
        tag = element if element and d.random() < 0.5 else plain
        name = self.named(PARTS[kind], 0.5 if tag == element else 1.0)
        if kind == "menu" or kind in ("sidebar", "share", "footer") and d.random() < 0.5:
            inside = self.links()
        elif kind == "comments":
            each = lambda: f"<div{self.named(PARTS[kind], 0.5)}><b>{self.words(1, 2)}</b><p>{self.sentences(8)}</p></div>"
            inside = f"<h3>{self.words(1, 3)}</h3>" + "".join(each() for _ in range(d.choice([1, 2, 4, 20])))
        elif kind == "form":
            inside = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        elif tag == "p":
            inside = self.sentences(3)
        else:
            inside = d.choice([self.sentences(3), f"<p>{self.sentences(4)}</p>", f"<h3>{self.words(1, 4)}</h3><p>{self.sentences(3)}</p>", f"<p>&copy; {self.words(2, 6)}</p>"])
        return f"<{tag}{name}>{inside}</{tag}>"

    def others(self, kinds: str, chance: float) -> str:
        return "".join(self.other(k) for k in kinds.split() if self.draw.random() < chance)

    def main(self) -> str:
        """Blocks of main text, with a few other parts between them."""
        d, out = self.draw, []

        def block(tag: str, text: str, linked: bool = False) -> str:
            self.said.append(text)
            words = text.split(" ")
            if linked and len(words) > 6:
                text = " ".join([*words[:2], f'<a href="/{self.word()}">{words[2]} {words[3]}</a>', *words[4:]])
            return f"<{tag}>{text}</{tag}>"

        if d.random() < 0.8:
            out.append(block("h1", self.words(2, 12)))
        for _ in range(d.choice([1, 2, 3, 5, 8, 15])):
            kind = d.random()
            if kind < 0.75:
                out.append(block("p", self.sentences(8) if d.random() < 0.85 else self.words(1, 4), d.random() < 0.3))
            elif kind < 0.83:
                out.append(block("h2", self.words(1, 8)))
            elif kind < 0.9:
                out.append("<ul>" + "".join(block("li", self.words(2, 15)) for _ in range(d.randint(2, 5))) + "</ul>")
            elif kind < 0.95:
                out.append("<blockquote>" + block("p", self.sentences(3)) + "</blockquote>")
            else:
                out.append("<table><tr>" + "".join(block("td", self.words(1, 4)) for _ in range(3)) + "</tr></table>")
            if d.random() < 0.08:
                out.append(self.other(d.choice(["advert", "sidebar", "share", "notice"])))
        return "".join(out)

    def page(self) -> str:
        d = self.draw
        before = self.others("notice header menu advert form menu", 0.5)
        main = self.main() + self.others("share sidebar comments", 0.2)
        layout = d.random()
        if layout < 0.4:
            main = f"<article{self.named(MAIN, 0.4)}>{main}</article>"
        elif layout < 0.8:
            main = f"<div{self.named(MAIN)}>{main}</div>"
        elif layout < 0.9:
            main = f"<table><tr><td>{self.links()}</td><td{self.named(MAIN, 0.5)}>{main}</td></tr></table>"
        if d.random() < 0.3:
            main = f"<main>{main}</main>"
        main += self.others("comments sidebar advert", 0.35)
        if d.random() < 0.4:
            main = f"<div{self.named(_NEUTRAL)}>{main}</div>"
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{before}{main}{self.others('form notice menu footer', 0.5)}</body></html>"


def labelled_pages(count: int = 400) -> Iterator[tuple[str, str]]:
    """Pages and their main text, the same ones each time."""
    for seed in range(count):
        writer = _Writer(seed)
        html = writer.page()
        yield html, " ".join(writer.said)
