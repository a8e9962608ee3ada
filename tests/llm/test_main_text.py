"""Main text of web pages: held-out accuracy, exact probabilities and odd markup. All pages are made up."""

from itertools import product

import numpy as np
import pytest

from fleetpulse.llm.dom import parse
from fleetpulse.llm.labelled_pages import labelled_pages
from fleetpulse.llm.main_text import Weights, extract_main_text, features, fit, forest, main_texts, marginals


@pytest.fixture(scope="module")
def weights():
    return fit(labelled_pages())


def test_held_out_pages_give_exactly_their_main_text(weights):
    held_out = list(labelled_pages(700))[400:]
    found = main_texts([html for html, _ in held_out], weights)
    assert np.mean([a == b for a, (_, b) in zip(found, held_out)]) > 0.95


def test_probabilities_equal_sums_over_all_states():
    nodes = parse("<div class=menu>a<p>b. c<a href=x>d</a></p></div><p>e</p>")
    names = {f: i for i, f in enumerate(sorted({f for i in range(len(nodes)) for f in features(nodes, i)}))}
    draw = np.random.default_rng(3)
    weights = Weights(names, draw.normal(size=len(names)), draw.normal(size=(3, 2, 2)))
    trees = forest([nodes], names)
    total, single = 0.0, np.zeros(len(nodes))
    for state in product((0, 1), repeat=len(nodes)):
        score = sum(weights.single[names[f]] for i in range(len(nodes)) if state[i] for f in features(nodes, i))
        score += sum(weights.pair[trees.kind[i], state[n.parent], state[i]] for i, n in enumerate(nodes) if i)
        total += np.exp(score)
        single += np.exp(score) * np.array(state)
    assert len(nodes) > 6
    assert np.allclose(marginals(trees, weights)[0], single / total)


def test_page_parts_are_left_out(spark, weights):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no</p>";</script></head><body>
    <header class="site-header"><p>The best news. Every day.</p></header><nav><ul><li><a href="/">Home</a><li><a href="/b">Sport &amp; more</a></ul></nav>
    <div id="cookie-notice"><p>We use cookies. They are small files. Do you agree?</p><button>Yes</button></div>
    <div class="content"><h1>A  long&nbsp;day</h1><p>It began <b>ear</b>ly &ndash; at 5&#39;s.<br>It ended <a href="/late">late in the evening</a>, as ever.
    <p>Nobody knew why, and nobody asked. <!-- <p>hidden</p> --></div>
    <section class="comments"><h3>2 comments</h3><div class="comment"><p>I knew. I have always known it, to be honest.</p></div></section>
    <aside><h3>Related</h3><a href="/x">Another day</a></aside><footer>&copy; Somebody</footer></body></html>"""
    rows = [(1, "u", html, "x"), (2, None, None, "x"), (None, "v", "", "x"), (3, "w", "  ", None), (3, "w", "<script>x", None), (1, "u", html, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    text = "A long day It began early – at 5's. It ended late in the evening, as ever. Nobody knew why, and nobody asked."
    found = sorted(map(tuple, extract_main_text(pages, weights).collect()), key=str)
    assert found == sorted([(1, "u", text), (2, None, ""), (None, "v", ""), (3, "w", ""), (3, "w", ""), (1, "u", text)], key=str)
    assert extract_main_text(pages.limit(0), weights).collect() == []


@pytest.mark.parametrize("part", ["<a \"", "<!--", "<p =' ", "</b>", "<b>", "<div>", "<li><ul>", "<", "&#"])
def test_broken_markup_takes_linear_time(weights, part):
    assert isinstance(main_texts([part * 20_000 + "text"], weights)[0], str)


def test_text_of_one_paragraph_stays_together():
    texts = [(n.text, n.paragraph) for n in parse('<p>one<span class="hl">two</span>three</p><td>x<td>y') if n.tag == "#text"]
    assert [t for t, _ in texts] == ["one", "two", "three", "x", "y"]
    assert len({p for _, p in texts[:3]}) == 1 and len({p for _, p in texts}) == 3
