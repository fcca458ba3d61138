from __future__ import annotations

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.main_text import extract, extract_pages, minimum_cut

# Made-up pages for the test.
NEWS = """<!DOCTYPE html><html><head><title>Site | Ferry</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Harbour Times</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Please accept them to read on.</div>
<article><h1>Ferry &amp; tide</h1><p>The <b>old</b> ferry&nbsp;left
 at noon.<br>It was late.</p><p>Why?</p><ul><li>One boat</li><li>Two boats</li></ul>
<div class="ad">Buy a boat today, only this week.</div><p>See <a href="/x">the timetable</a> for more.</p>
<section id="comments"><p>Great article, I took that ferry myself last year.</p></section></article>
<aside><p>Most read this week: a long story about bread.</p></aside><form><label>Your name</label><input></form>
<footer>&copy; Harbour Times. All rights reserved.</footer></body></html>"""

PLAIN = """<body><div><a href=1>Home</a> | <a href=2>About</a></div><div><div>A first long paragraph about the weather on the coast.</div>
<div>Short one</div><div>A second long paragraph, which says much the same again.</div></div><div><a href=3>Next</a></div>"""


def test_article_without_its_surroundings():
    assert extract(NEWS) == "Ferry & tide The old ferry left at noon. It was late. Why? One boat Two boats See the timetable for more."


def test_sections_named_after_their_headings():
    """Made-up article whose section ids contain words that also name menus, comments and the like."""
    ids = ["search-algorithms", "related-work", "social-impact", "cookie-recipe"]
    sections = "".join(f'<section id="{x}"><header><h2>Part {x}</h2></header><p>All about {x} in one line.</p><ul><li>One</li><li>Two</li></ul></section>' for x in ids)
    around = """<div class="share-buttons">Tell your friends about it.</div><div class="comment-list"><p>I read this twice, thank you.</p></div>
<div id="related-posts"><ul><li><a href="/a">Another long story about bread</a></li><li><a href="/b">And one about boats</a></li></ul></div>"""
    expected = " ".join(f"Part {x} All about {x} in one line. One Two" for x in ids)
    for holder in ("article", "main"):
        assert extract(f"<body><{holder}>{sections}{around}</{holder}></body>") == expected


def test_attributes_as_browsers_read_them():
    """Made-up markup: stray quotes, words that only look like attributes, values with a bracket, and formulas."""
    page = """<article><p title='Tom's page'>One line.</p><section data-title='The hidden valley' data-x="a > b"><p class=wide>Two lines.</p></section>
<p>As <math><mi>x</mi><mo>=</mo><mn>3</mn></math> shows.</p><p hidden>Not this.</p><p aria-hidden="true">Nor this.</p><p style="color: red; display: none">Nor that.</p>
<p title="never closed>Three lines.</p></article>"""
    assert extract(page) == "One line. Two lines. As x=3 shows. Three lines."


def test_page_without_telling_elements():
    assert extract(PLAIN) == "A first long paragraph about the weather on the coast. Short one A second long paragraph, which says much the same again."


def test_odd_pages(spark):
    pages = [None, "", "plain words in a file of their own, with no markup.", "<p>2 < 3 and 4 > 3, as everybody knows.</p>", "<article><p>open", "<!-- never closed <p>x", "<article>" + "<p>One more line.</p>" * 20_000]
    expected = ["", "", pages[2], "2 < 3 and 4 > 3, as everybody knows.", "open", "", " ".join(["One more line."] * 20_000)]
    frame = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r for r in extract_pages(frame).collect()}
    assert [got[i].text for i in range(len(pages))] == expected
    assert [got[i].n_chars for i in range(len(pages))] == [len(t) for t in expected]
    assert extract_pages(frame.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-6, 6).map(lambda x: x + 0.25), min_size=1, max_size=7), st.data())
def test_cut_is_minimal(scores, data):
    n = len(scores)
    pairs = st.tuples(st.integers(0, n - 1), st.integers(0, n - 1)).filter(lambda p: p[0] < p[1])
    ties = data.draw(st.dictionaries(pairs, st.integers(1, 8).map(float), max_size=12)) if n > 1 else {}

    def cost(label):
        return sum(abs(s) for s, x in zip(scores, label, strict=True) if x != (s > 0)) + sum(w for (a, b), w in ties.items() if label[a] != label[b])

    assert cost(minimum_cut(scores, ties)) == min(cost(x) for x in product([False, True], repeat=n))
