"""Main text of pages made up for the test, whose text is known."""

import random

import pytest

from basket.llm import pages

PAGES = "page_id long, url string, html string, text string, host string, blocks int"


def said(draw, n):
    return " ".join("".join(draw.choices("abcdeß&<", k=4)) for _ in range(n))


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&#60;")


def site(draw, host, n, layout):
    """[(page_id, url, html)], {page_id: text} of a site whose pages all carry the same two sentences."""
    rows, texts = [], {}
    same = said(draw, 12), said(draw, 9)
    for i in range(n):
        page_id = 1000 * len(host) + i
        paragraphs = [said(draw, draw.randint(3, 40)) for _ in range(draw.randint(1, 6))]
        rows.append((page_id, f"https://{host}/{i}", layout(*map(escaped, same), [escaped(p) for p in paragraphs], i, escaped(said(draw, 5)))))
        texts[page_id] = "\n\n".join(paragraphs)
    return rows, texts


def marked(first, last, paragraphs, i, varying):
    """An article with a box above and below it, comments and an advert, and some markup left open."""
    return (
        f"<html><head><title>{i}</title><script>var a='</p><p>';</script></head><body class='with-sidebar'><nav><li>{varying}<li>b</nav>"
        f"<div class=ad>{varying}</div><main><article class='post'><p>{first}<header><h1>{paragraphs[0]}</h1></header><!-- <p>no</p> -->"
        + "".join(f"\n<p><b>{p.replace(' ', '<br> ', 1)}</b>" for p in paragraphs[1:])
        + f"<div id='readerComments'><p>{varying}</p></div><p>{last}</article><form><p>{varying}</form></main><footer>{varying}</footer>"
    )


def plain_boxes(first, last, paragraphs, i, varying):
    """Nothing but nameless boxes: the parts that all pages share can only be told by comparing pages."""
    return f"<DIV><DIV>{first}</DIV><DIV><A HREF=/>{varying}</A></DIV></DIV><DIV>" + "".join(f"<DIV>{p}</DIV>" for p in paragraphs) + f"</DIV><DIV>{last}"


@pytest.mark.parametrize("layout", [marked, plain_boxes])
def test_shared_parts_go(spark, layout):
    draw = random.Random(8)
    rows, texts = site(draw, "one.example", 40, layout)
    more, other = site(draw, "two.example:80", 9, layout)
    rows, texts = rows + more, texts | other
    # A third of a site's pages are copies of one article; that doesn't make it a template.
    rows += [(10**9 + i, f"http://one.example/copy{i}", rows[3][2]) for i in range(20)]
    texts |= {10**9 + i: texts[rows[3][0]] for i in range(20)}
    result = pages.extract_main_text(spark.createDataFrame([(*r, "x", "y", 1) for r in rows], PAGES)).collect()
    assert {r.page_id: r.text for r in result} == texts
    assert all(r.n_chars == len(r.text) for r in result) and len(result) == len(rows)


def test_odd_pages(spark):
    odd = {
        None: "",
        "": "",
        " just text &amp; no markup ": "just text & no markup",
        "<article><p>a<p>b&nbsp;&eacute;\t\n c</i></div></article></article>": "a\n\nb é c",
        "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>next": "deep\n\nnext",
        "<form><p>All of it</p><input name=a></form>": "All of it",
        "<script>only()</script><nav>menu</nav>": "",
        "<article>" + "<p>word</p>" * 20_000 + "</article>": "\n\n".join(["word"] * 20_000),
        "<p>1 < 2 && a<b": "1 < 2 && a<b",
    }
    rows = [(None if i % 3 else i, url, html, None, None, None) for i, html in enumerate(odd) for url in ("http://odd.example/a", None, "no address", "http://odd.example/a")]
    result = pages.extract_main_text(spark.createDataFrame(rows, PAGES))
    assert sorted(r.text for r in result.collect()) == sorted(text for text in odd.values() for _ in range(4))
    assert pages.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_matching_keeps_the_order():
    """The most nodes that pair up in page order; inner ones count too."""
    ours = pages.main_part("<div><p>a<p>b</div><p>x<div><p>c<p>d<p>e</div><p>y")
    pages._set_labels(ours)
    wrapper = pages._wrapper(tuple(pages.outline("<p>y<div><p>c<p>q<p>e</div><p>x")))
    count, matched = pages.match_trees(ours, wrapper)
    assert (count, sorted(node.text for node, _ in matched)) == (3, ["c", "e"])


def test_large_pages_are_compared(spark):
    """A site that has nothing but long pages of many elements has a wrapper too."""

    def long_page(first, last, paragraphs, i, varying):
        return plain_boxes(first, last, [f"{p} {i} {k}" for k in range(2500) for p in paragraphs[:1]], i, varying)

    rows, _ = site(random.Random(3), "large.example", 6, long_page)
    assert all(len(html) > pages.WRAPPER_BYTES for *_, html in rows)
    result = pages.extract_main_text(spark.createDataFrame([(*r, None, None, None) for r in rows], PAGES)).collect()
    for row in result:
        i = row.page_id % 1000
        assert [block.split()[-2:] for block in row.text.split("\n\n")] == [[str(i), str(k)] for k in range(2500)]


@pytest.mark.parametrize("kept, wide", [(1 << 20, 64), (1, 64), (1, 0)])
def test_best_pairs_in_parts(monkeypatch, kept, wide):
    """Working rows out again, and with numpy, gives the same pairs: those that bring most, the first of equal ones."""
    monkeypatch.setattr(pages, "KEPT_CELLS", kept)
    monkeypatch.setattr(pages, "WIDE", wide)
    rows = [([0, 2], [1, 1]), ([1], [3]), ([], []), ([0, 2], [1, 1]), ([1, 3], [1, 2]), ([3], [2])]
    assert pages.best_pairs(rows, 4) == (7, [(0, 0), (1, 1), (3, 2), (4, 3)])
