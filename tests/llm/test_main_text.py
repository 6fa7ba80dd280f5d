"""Main text of made-up pages, and tree matching against trying all matchings."""

from __future__ import annotations

import random
from functools import cache

from gridcast.llm.main_text import extract_main_text
from gridcast.llm.page_tree import _parsed, align, read_page, shape_of

PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style></head><body class="login"><nav><ul><li>menu {i}<li>more</ul></nav>
<div class="ad">buy {i}</div><header>Site</header><div id=content><h1>Head &amp; line {i}</h1><p>All  rights
reserved</p><p><b>First <i>text</i> {i}<br>goes on<p>Second &lt;{i}&gt; text<!-- hidden --><script>var a="</p>";</script> ends
<form><p>Name</form><div class="user comments"><p>Nice {i}</p></div></div><aside>side</aside><footer>&copy; {i}</footer></body></html>"""


def test_main_text_of_a_host(spark):
    rows = [(i, f"https://WWW.example.com:80/{i}", PAGE.replace("<p>All  rights\nreserved</p>", "<div class=legal>All  rights\nreserved</div>").format(i=i)) for i in range(30)]
    rows += [(100, "http://other.example.com/", "<article><header>By me</header><p>A &eacute;&#233;<p>B</article><p>outside")]
    rows += [(101, None, None), (102, "not a url", ""), (103, "http://x/", "plain\n text"), (104, "http://x/", "<p>cut &am"), (105, "http://x/", "<p>cut <a href='x"), (105, "http://x/", "<p>cut <a href='x")]
    rows += [(200 + i, "http://copies.example.com", "<div>the same page</div>") for i in range(20)]
    pages = spark.createDataFrame([(*r, "w") for r in rows], "page_id long, url string, html string, wrapper string").repartition(4)
    found = {}
    for row in extract_main_text(pages).collect():
        found.setdefault(row.id, []).append(row.text)
    for i in range(30):
        assert found[i] == [f"Head & line {i}\nFirst text {i} goes on\nSecond <{i}> text ends"]
    assert found[100] == ["By me\nA éé\nB"]
    assert [found[i] for i in range(101, 106)] == [[""], [""], ["plain text"], ["cut &am"], ["cut", "cut"]]
    assert all(found[200 + i] == ["the same page"] for i in range(20))
    assert extract_main_text(pages.limit(0)).collect() == []


def test_copies_of_an_article_are_no_template(spark):
    article = "<h1>Head {i}</h1><p>Text {i}</p>"
    rows = [(i, "http://x/", article.format(i=i)) for i in range(15)]
    rows += [(100 + i, "http://x/", article.format(i="of copies") + "<blockquote>Quoted once</blockquote>") for i in range(20)]
    found = {r.id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Head {i}\nText {i}" for i in range(15))
    assert all(found[100 + i] == "Head of copies\nText of copies\nQuoted once" for i in range(20))


def test_the_wrapper_alone_finds_the_article(spark):
    """No tag or class name tells menu, advert, article and footer apart; a subheading never changes."""
    page = """<body><div><ul><li><a href=/>Menu {i}</a><li><a href=/x>More</a></ul></div><div><p>Buy one of {ad}</p></div>
    <div><div><h2>Head {i}</h2></div><div><p>First {i}</p><h2>Background</h2><p>Second {i}</p><h2>Always the last line</h2></div></div><div>About us</div>"""
    for pages in (9, 15):
        rows = [(i, "http://x/", page.format(i=i, ad=i % 3)) for i in range(pages)]
        found = {r.id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert found == {i: f"Head {i}\nFirst {i}\nBackground\nSecond {i}\nAlways the last line" for i in range(pages)}


def test_long_lists_of_elements_are_aligned():
    rng = random.Random(1)
    kinds = ["<p>x</p>", "<h2>y</h2>", "<div><p>z</p></div>", "<ul><li>a</ul>"]
    shapes = [shape_of(read_page("".join(rng.choices(kinds, k=5000)))[0]) for _ in range(2)]
    assert len(align(*shapes)) > 3000


def test_alignment_is_the_largest_one():
    pages = ["<div><p>a<p>b<h2>c</h2><ul><li>x</ul></div>", "<div><h2>c</h2><p>a</p><ul></ul><ol><li>x</ol></div>", "<p>a", "<div class=x><p></div><div><h2></h2><ul><li></ul><h2></h2></div>", ""]
    shapes = [shape_of(read_page(p)[0]) for p in pages]

    def best(left, right):
        @cache
        def lists(xs, ys):
            if not xs or not ys:
                return 0
            return max(lists(xs[1:], ys), lists(xs, ys[1:]), node(xs[0], ys[0]) + lists(xs[1:], ys[1:]))

        def node(a, b):
            return 0 if left[a][0] != right[b][0] else 1 + lists(tuple(left[a][1]), tuple(right[b][1]))

        return node(0, 0)

    for a in shapes:
        for b in shapes:
            found, left, right = align(a, b), _parsed(a), _parsed(b)
            assert len(found) == len(set(found.values())) == best(left, right)
            assert all(left[x][0] == right[y][0] for x, y in found.items())


def test_deep_and_long_pages():
    root, blocks = read_page("<div>" * 20_000 + "text" + "<p>word" * 20_000)
    assert len(blocks) == 20_001 and shape_of(root).count("(") < 1000
