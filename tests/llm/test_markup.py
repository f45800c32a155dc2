"""Main text of pages. All pages are made up for the tests."""

import random
import time

import numpy as np
import pytest

from loadcurve.llm import markup

SCHEMA = "page_id long, url string, html string, host string, row string"


def texts(page):
    return [text for _, text in markup.blocks(page)]


@pytest.mark.parametrize("page, expected", [
    ('<article><p class="notice">Note<p>Real text</article>', ["Real text"]),
    ('<div><p>The story</p></div><article class="card">Other</article>', ["The story", "Other"]),
    ('<article><div class="share-price-table">1</div><p id="notice-period">2</p><div class="comment-list">3</div><i data-id="ad">4</i></article>', ["1", "2", "4"]),
    ("<article><ul><li class=ad>a<li>b<ul><li>c</ul>d</ul><table><tr><td class=ad>e<td>f</div><tr><td>g</table>h", ["b", "c", "d", "f", "g", "h"]),
    ("<article>one <span class='ad'>two</span>three &lt;b&gt; 1 < 2 <!-- > four --><!-->five<br>six<svg/>", ["one three <b> 1 < 2 five six"]),
    ("<form><nav>menu</nav>field<article>text<form>mail</form></article></form>", ["text"]),
    ('<p>a<a title="b>c</a><p>d', ["ac", "d"]),
    ("<script>'<p>x'</script ><p>y<title>z", ["y"]),
    ("", []), ("<", ["<"]), ("<p", []),
])
def test_blocks(page, expected):
    assert texts(page) == expected


@pytest.mark.parametrize("part", ["<p ", "</b>", "<b>", '<p ">" ', "<!-", "</title ", "<li>", '<p class="', "<"])
def test_odd_markup_takes_linear_time(part):
    began = time.time()
    markup.blocks("<b><title>" + part * (1_000_000 // len(part)))
    markup.blocks("<b><div>" + part * (1_000_000 // len(part)))
    assert time.time() - began < 10


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_array(depth):
    tokens = np.random.default_rng(depth).integers(0, 3, 300).astype(np.uint64)
    order, new = markup.suffix_array(tokens, depth)
    suffixes = [tuple(tokens[i:i + depth]) for i in range(300 - depth + 1)]
    assert order.tolist() == sorted(range(len(suffixes)), key=lambda i: (suffixes[i], i))
    assert new.tolist() == [k == 0 or suffixes[order[k]] != suffixes[order[k - 1]] for k in range(len(order))]
    assert len(markup.suffix_array(tokens[:depth - 1], depth)[0]) == 0


def test_blocks_repeated_on_a_host_go(spark):
    r = random.Random(3)
    pages = []
    for i in range(120):
        made = [" ".join(r.choice("abc") for _ in range(r.randint(1, 14))) for _ in range(4)]
        pages.append((i, f"http://h{i % 2}.org/{i}", made))

    def runs(made):
        words = " ".join(made).split()
        return {tuple(words[k:k + 8]) for k in range(len(words) - 7)}

    expected = {}
    for i, url, made in pages:
        others = set().union(*(runs(other) for j, _, other in pages if j != i and j % 2 == i % 2))
        words = " ".join(made).split()
        covered = [any(tuple(words[k:k + 8]) in others for k in range(max(0, at - 7), at + 1) if k + 8 <= len(words)) for at in range(len(words))]
        kept, at = [], 0
        for text in made:
            size = len(text.split())
            if 2 * sum(covered[at:at + size]) <= size:
                kept.append(text)
            at += size
        expected[i] = "\n\n".join(kept)
    rows = [(i, url, "".join(f"<div>{x}</div>" for x in made), "h", "r") for i, url, made in pages]
    found = {x.id: x.text for x in markup.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected and any(found.values()) and len({len(x) for x in found.values()}) > 5


def test_short_menus_around_an_article_go(spark):
    copy = "the same article stands on every one of these pages in full"
    rows = [(i, "http://a.org/", f"<div>Home News</div><div>Story {i}</div><article>{copy}</article><div>Help</div>", None, None) for i in range(3)]
    rows += [(None, None, None, None, None), (7, None, "", None, None), (8, None, "<div>Home News</div>", None, None), rows[0]]
    found = markup.main_text(spark.createDataFrame(rows, SCHEMA))
    assert sorted((-1 if x.id is None else x.id, x.text, x.marked) for x in found.collect()) == sorted(
        [(i, f"Story {i}\n\n{copy}", True) for i in (0, 0, 1, 2)] + [(-1, "", False), (7, "", False), (8, "Home News", False)])
    assert markup.main_text(spark.createDataFrame([], SCHEMA)).collect() == []
