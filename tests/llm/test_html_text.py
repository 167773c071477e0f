"""Main texts of pages built here, whose article is known."""

import time

import pytest

from brewscope.llm import html_text

PAGE = """<!DOCTYPE html><HTML><head><title>T</title><script>var a="</p><p>no";</script><style>p{{}}</style></head><body class="b1">
<header><a href="/">Home</a></header><nav><ul><li><a href="x">Menu</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy now</div><div class="post-{n}"><h1>Title &amp; more</h1><p>First&nbsp;  line<br>goes
on<p><b>Second</b> one &#233;&lt;p&gt;<ul><li>Item</ul><form><p>Sign up</form>{more}<div class='comments'>{comments}</div></div>
<aside><p>Other things</aside><footer>&copy; someone</footer></body></html>"""
TEXT = "Title & more\nFirst line goes on\nSecond one é<p>\nItem"


def _pages():
    rows = [(i, f"https://h.example/{i}?a=1", PAGE.format(n=i, more="", comments="<p>Nice text!" * i)) for i in range(30)]
    rows.append((50, "HTTP://H.example:80/x", "<body><div class=other><p>Only this here</p></div>"))
    rows += [(60, None, None), (61, "https://h.example/e", ""), (62, "not a url", PAGE.format(n=5, more="", comments="")), (63, "https://z.example/", "<!-- " * 3000 + "<a '" * 3000)]
    rows.append(rows[3])
    return rows


def test_articles_are_found(spark):
    rows = [(*r, "x") for r in _pages()]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(out) == len(rows)
    text = {r.page_id: r.text for r in out}
    assert all(text[i] == TEXT for i in [*range(30), 62])
    assert text[50] == "Only this here"
    assert text[60] == text[61] == text[63] == ""
    assert all(r.n_chars == len(r.text) for r in out)


def test_deep_and_long_pages():
    deep = "<body>" + "<div class=a>" * 5000 + "<p>Deep text" + "</div>" * 5000
    assert html_text.main_text(deep, None) == "Deep text"
    assert html_text.main_text("<p>" + "word " * 200_000, None) == ("word " * 200_000).strip()


def test_parts_with_long_paths_stay_in_the_article():
    inner = "<div class='" + " ".join(f"utility-{c}" for c in "abcdefghijklmnopqrstuvwxyz" * 3) + "'>"
    page = f"<body><article><p>{'Long text. ' * 30}</p>{inner}<p>Inner text.</p><div><p>Innermost text.</p></div></div></article></body>"
    text = html_text.main_text(page, "/body/article")
    assert text.endswith("Long text.\nInner text.\nInnermost text.")


def test_sections_named_after_their_heading_stay():
    told = "This part explains the matter in full sentences, as any other part of the article does. "
    names = ["side-effects", "related-work", "search-algorithms", "login-flow", "search"]
    parts = "".join(f'<section id="{n}"><h2>{n}</h2><p>{told}</p></section>' for n in names)
    other = '<div class="share"><a href="x">Share this</a></div><div id="related"><a href="x">Another article</a></div>'
    other += f'<div id="comments" class="comments-area"><p>{told * 3}</p></div>'
    for open_, close in (("<article>", "</article>"), ("<div class=document>", "</div>")):
        page = f"<body>{open_}<p>{told * 9}</p>{parts}{other}{close}<div id=main-sidebar><p>{told}</p></div></body>"
        text = html_text.main_text(page, None)
        assert text.split("\n")[1:] == [line for n in names for line in (n, told.strip())]


def test_headline_lead_and_smaller_sections_stay():
    long, short = "A long text goes on and on. " * 40, "A smaller section has its own say, which is also a part of the whole article here."
    head = "<h1>Headline</h1><p>Lead.</p>"
    pages = [
        f"<article>{head}<div class=entry-content><p>{long}</p></div><div class=b><p>{short}</p></div></article>",
        f"<div class=post>{head}<div class=entry-content><p>{long}</p></div><div class=b><p>{short}</p></div></div>",
        f"<div class=top>{head}</div><article><section class=a><p>{long}</p></section><section class=b><p>{short}</p></section></article>",
        f"<main><div class=top>{head}</div><div class=a><p>{long}</p></div><div class=b><p>{short}</p></div></main>",
    ]
    for page in pages:
        page = f"<body><nav><a href=x>Menu</a></nav>{page}<div class=end><a href=x>More pages</a></div></body>"
        for path in (None, html_text.best_path(page)[0]):
            assert html_text.main_text(page, path) == f"Headline\nLead.\n{long.strip()}\n{short}"


TOLD = "This article tells the whole story in long sentences, one after the other. " * 5


@pytest.mark.parametrize("body", [
    '<div class=wrap><header><h1>Site name</h1><p>All the news that we could find for you today, each day anew.</p></header>{article}</div>',
    '<div class=wrap><header><div class=brand><h1>Site name</h1></div></header><div class=text><h1>Headline</h1><p>{told}</p></div></div>',
    '<div class=logo><h1>Site name</h1></div>{article}',
    '{article}<ol class="comment-list"><li>First, a long comment: {told}<ol><li>Reply {told}</ol><li>Another {told}</ol>',
    '{article}<section class="discussion"><p>A reader says: {told}</p></section>',
    '{article}<div class="more-stories"><p>Another story: {told}</p></div>',
])
def test_site_headers_and_comments_are_left_out(body):
    article = f"<article><header><h1>Headline</h1></header><p>{TOLD}</p></article>"
    page = f"<body>{body.format(article=article, told=TOLD)}</body>"
    for path in (None, html_text.best_path(page)[0]):
        assert html_text.main_text(page, path) == f"Headline\n{TOLD.strip()}"


def test_lists_of_the_article_stay():
    page = f"<body><article><p>{TOLD}</p><ul class=steps><li>One<ul><li>Two</ul></ul><p>End</p></article></body>"
    assert html_text.main_text(page, None) == f"{TOLD.strip()}\nOne\nTwo\nEnd"


@pytest.mark.parametrize("junk", ["<a ", "<a '", '<a b="', "<script ", "<div>", "</section><div>", "<!", "<", "<p", "<ul><li>"])
def test_broken_pages_take_linear_time(junk):
    start = time.monotonic()
    html_text.main_text(f"<body><p>{TOLD}</p>" + junk * (1_000_000 // len(junk)), None)
    assert time.monotonic() - start < 20


def test_large_ids_beside_a_missing_one(spark):
    rows = [(2**60 + 1, "https://h.example/a", "<p>é 𝒳"), (None, None, "<p>b")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text, r.n_chars) for r in got} == {(2**60 + 1, "é 𝒳", 3), (None, "b", 1)}


def test_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
