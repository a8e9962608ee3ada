"""The main text of web pages, by a tree-structured graphical model of their elements.

Each element either holds main text or doesn't, and each text block is main text or isn't. What
a node is called and how its text looks speak for one or the other; potentials between parents
and children carry that through the tree. Messages go from the leaves to the root and back
(sum-product), which gives every block's exact probability. The weights are those under which
labelled pages are likeliest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.dom import Node, parse
from fleetpulse.llm.labelled_pages import labelled_pages

#: Pages that a task handles at once.
STEP_PAGES = 256
#: Kinds of link between parent and child: to a text block, to a plain element, to one with a telling name.
_TO_TEXT, _TO_PLAIN, _TO_NAMED = range(3)
_PLAIN = set("#page body div p span ul ol li dl dt dd table tbody thead tr td th section h1 h2 h3 h4 h5 h6 blockquote pre center font b i a".split())


def one_line(text: str) -> str:
    """A text with single spaces for its white space, trimmed."""
    return " ".join(text.split())


def features(nodes: list[Node], i: int) -> list[str]:
    """What speaks for or against a node."""
    node = nodes[i]
    if node.tag != "#text":
        return [f"<{node.tag}>", *{f".{w}" for w in node.words}]
    text = one_line(node.text)
    size = len(text).bit_length()
    linked = (4 * min(node.linked, len(text)) + len(text) - 1) // max(1, len(text))
    marks = min(3, sum(text.count(m) for m in ".?!"))
    return [f"size {min(size, 10)}", f"linked {linked}", f"marks {marks}", f"in <{nodes[node.parent].tag}>"]


class Forest(NamedTuple):
    """The trees of several pages: parents come before their children, roots have parent -1."""

    parent: np.ndarray
    kind: np.ndarray
    levels: list[np.ndarray]
    #: Which feature which node has.
    node: np.ndarray
    feature: np.ndarray


class Weights(NamedTuple):
    """Score of each feature for main text, and potentials by kind of link, parent's and child's state."""

    names: dict[str, int]
    single: np.ndarray
    pair: np.ndarray


def forest(pages: list[list[Node]], names: dict[str, int]) -> Forest:
    parent, kind, depth, node, feature = [], [], [], [], []
    for nodes in pages:
        base = len(parent)
        for i, n in enumerate(nodes):
            parent.append(n.parent + base if n.parent >= 0 else -1)
            depth.append(depth[parent[-1]] + 1 if n.parent >= 0 else 0)
            found = [names[f] for f in features(nodes, i) if f in names]
            named = n.tag not in _PLAIN or any(f".{w}" in names for w in n.words)
            kind.append(_TO_TEXT if n.tag == "#text" else _TO_NAMED if named else _TO_PLAIN)
            node += [base + i] * len(found)
            feature += found
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if depth else []
    return Forest(np.array(parent, np.int64), np.array(kind, np.int64), levels, np.array(node, np.int64), np.array(feature, np.int64))


def marginals(trees: Forest, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """By sum-product: each node's probability of main text, and that of each pair of states with its parent."""
    size = len(trees.parent)
    belief = np.zeros((size, 2))
    belief[:, 1] = np.bincount(trees.node, weights=weights.single[trees.feature], minlength=size)
    pair = weights.pair[trees.kind]  # node, parent's state, own state
    up = np.zeros((size, 2))
    for level in trees.levels[:0:-1]:
        up[level] = np.logaddexp(*np.moveaxis(pair[level] + belief[level, None, :], 2, 0))
        np.add.at(belief, trees.parent[level], up[level])
    joint = np.zeros((size, 2, 2))
    for level in trees.levels[1:]:
        above = belief[trees.parent[level]] - up[level]  # what the parent knows without this child
        both = above[:, :, None] + pair[level] + belief[level, None, :]
        own = np.logaddexp(both[:, 0], both[:, 1])
        belief[level] = own
        joint[level] = np.exp(both - np.logaddexp(own[:, 0], own[:, 1])[:, None, None])
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), joint


def states(nodes: list[Node], main: str) -> np.ndarray:
    """Which blocks follow each other in a page's main text, and which elements hold one of them."""
    state, at = np.zeros(len(nodes), dtype=bool), 0
    for i, n in enumerate(nodes):
        text = one_line(n.text)
        if text and main.startswith(text, at) and main[at + len(text) : at + len(text) + 1] in ("", " "):
            state[i] = True
            at += len(text) + 1
    for i in range(len(nodes) - 1, 0, -1):
        state[nodes[i].parent] |= state[i]
    return state


def fit(labelled: Iterable[tuple[str, str]], rounds: int = 120, rate: float = 0.3, decay: float = 2e-4, least: int = 3) -> Weights:
    """The weights under which pages with a given main text are likeliest.

    Takes pairs of html and main text, whose blocks are joined by single spaces. Features of fewer
    than `least` nodes are left out. Every round moves the weights towards what the labels show
    more often than the model expects.
    """
    pairs = [(parse(html), text) for html, text in labelled]
    pages = [nodes for nodes, _ in pairs]
    counts = Counter(f for nodes in pages for i in range(len(nodes)) for f in features(nodes, i))
    names = {f: k for k, f in enumerate(sorted(f for f, n in counts.items() if n >= least))}
    trees = forest(pages, names)
    state = np.concatenate([states(nodes, text) for nodes, text in pairs]).astype(np.int64)
    child = np.flatnonzero(trees.parent >= 0)
    seen_pairs = np.zeros((3, 2, 2))
    np.add.at(seen_pairs, (trees.kind[child], state[trees.parent[child]], state[child]), 1)
    seen = np.concatenate([np.bincount(trees.feature, weights=state[trees.node], minlength=len(names)), seen_pairs.ravel()])

    values, first, second = (np.zeros(len(seen)) for _ in range(3))
    split = lambda: Weights(names, values[: len(names)], values[len(names) :].reshape(3, 2, 2))
    for step in range(1, rounds + 1):
        single, joint = marginals(trees, split())
        pair = np.zeros((3, 2, 2))
        np.add.at(pair, trees.kind[child], joint[child])
        expected = np.concatenate([np.bincount(trees.feature, weights=single[trees.node], minlength=len(names)), pair.ravel()])
        slope = (seen - expected) / len(pages) - decay * values
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        values = values + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return split()


def main_texts(pages: list[str | None], weights: Weights) -> list[str]:
    """The main text of each page."""
    parsed = [parse(html) for html in pages]
    likely, _ = marginals(forest(parsed, weights.names), weights)
    found, base = [], 0
    for nodes in parsed:
        paragraphs: dict[int, list[str]] = {}
        for i, n in enumerate(nodes, base):
            if n.tag == "#text" and likely[i] >= 0.5:
                paragraphs.setdefault(n.paragraph, []).append(n.text)
        found.append(" ".join(filter(None, (one_line("".join(p)) for p in paragraphs.values()))))
        base += len(nodes)
    return found


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Adds the main text of each page (`page_id, url, html`) as `text`, "" if it has none.

    White space within a block becomes one space, and blocks are joined by one. A null page has no
    text; every row gives one row. Without `weights`, those fitted to `labelled_pages` are used.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights or fit(labelled_pages()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_PAGES):
                part = batch.slice(at, STEP_PAGES)
                text = pa.array(main_texts(part["html"].to_pylist(), shared.value), pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], text], ["page_id", "url", "text"])

    kept = pages.select("page_id", "url", "html")
    types = dict(kept.dtypes)
    return kept.mapInArrow(run, f"page_id {types['page_id']}, url {types['url']}, text string")
