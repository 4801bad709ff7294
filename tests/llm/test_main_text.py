"""Main texts of pages that are made up here, and the minimum cut against all labellings."""

import random
from itertools import product

import numpy as np
import pytest

from textlab.llm import main_text as M

NONE = np.zeros(7)
ARTICLE = "A title & more\nThe first paragraph, which is long enough to look like one.\nIt has a link and a break.\none\ntwo"
PARTS = """<h1>A title &amp; more</h1><p>The first  paragraph, which is long enough to look like one.
<p>It has <a href=x>a link</a><br>and a break.</p><div class="ad-box">Buy this now. It is the best thing ever sold.</div><ul><li>one<li>two</ul>"""
AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Site</a></header>
<nav><ul><li><a href=1>Menu</a></ul></nav><div class="cookie-notice"><p>We use cookies to make this site better. Do you agree?</p></div>%s
<section id="comments"><article><p>I do not agree with any of this, and say so at length. It is here.</p></article></section>
<form><label>Your name</label><input></form><aside>Related</aside><script>var a = "<p>x</p>";</script><footer>&copy; 2020</footer></body></html>"""


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randint(1, 7)
        costs = [rng.choice([-3, 3]) * rng.random() for _ in range(n)]
        pairs = {(i, j): rng.random() for i in range(n) for j in range(i) if rng.random() < 0.5}
        links = {i: {} for i in range(n)}
        for (i, j), w in pairs.items():
            links[i][j] = links[j][i] = w

        def price(kept):
            return sum(abs(c) for c, k in zip(costs, kept) if (c > 0) != bool(k)) + sum(w for (i, j), w in pairs.items() if kept[i] != kept[j])

        assert price(M.min_cut(costs, links)) == pytest.approx(min(map(price, product([0, 1], repeat=n))))


@pytest.mark.parametrize("wrapper", ["<article>%s</article>", "<main><div>%s</div></main>", '<div class="page-content">%s</div>', "<form><div id=content>%s</div></form>",
                                     "<article><header>%s</header></article>"])
def test_only_the_article_is_kept(wrapper):
    assert M.main_text(AROUND % (wrapper % PARTS), NONE) == ARTICLE


def test_broken_pages():
    assert M.main_text("", NONE) == M.main_text("<p", NONE) == M.main_text("</div></p>", NONE) == ""
    assert M.main_text("<article>&lt;b&gt; 1 < 2 <b>x</b>y</p> z<!-- c --><script>a<b</script></article", NONE) == "<b> 1 < 2 xy\nz"
    assert M.main_text("<article>" + "<div><p>a" * 5000, NONE) == "\n".join("a" * 5000)


def test_text_tells_content_where_elements_say_nothing(spark):
    long = "This is a sentence of a longer text. And here is another one that ends it."
    page = "<nav><ul>" + "<li><a href=x>go</a>" * 5 + "</ul></nav><article>" + f"<p>{long}</p>" * 5 + "</article>"
    pages = spark.createDataFrame([(i, "u", page, "t") for i in range(30)], "page_id long, url string, html string, text string")
    weights = M.fit_text_weights(pages)
    asked = [(1, None), (2, ""), (3, f"<div><a href=x>go</a></div><div><a href=x>on</a></div><div>{long}</div><div>{long}</div>")]
    df = spark.createDataFrame([(i, "u", h, "t") for i, h in asked], pages.schema)
    assert {r.page_id: r.text for r in M.extract_main_text(df, weights).collect()} == {1: "", 2: "", 3: f"{long}\n{long}"}
    assert (M.fit_text_weights(pages.limit(0)) == 0).all()
