"""Extract the main text of web pages by the layout that a host's pages share.

Every page names the container that holds all of its running text, as a generalised
path of tags and classes such as `body/div.main/article.post-9`. Spark counts the paths
per host, and the winning path is where the text is taken from on all pages of the
host, so that a page with a short article and a long comment section is read like its
neighbours. A page without that path uses its own container. On every page the text
reaches out to what belongs to the container: the rest of its article, text directly
beside it, and the headline.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_pages

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Attributes up to the end of their tag; a tag that is never closed ends where the next
# one starts, so that each character is looked at a bounded number of times.
_REST = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+(?:>|(?=<)|\Z)"
# Comments, raw elements with their content, declarations and tags; an unclosed comment
# or raw element reaches to the end of the page.
_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b{_REST}(?:.*?</(?P=raw)\s*+>|.*)"
    r"|<[!?][^>]*+>?"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_REST})",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Tags that can hold an article.
_CONTAINERS = frozenset("body main article section div td center nav aside footer header form dialog".split())
# Lists are looked at only if their names say that they are not the article.
_LISTS = frozenset("ul ol dl".split())
_NOT_TEXT = frozenset("nav aside footer form dialog select button menu".split())
# Tags that end a block of text.
_BLOCKS = _CONTAINERS | _NOT_TEXT | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure figcaption hr address fieldset details summary hgroup".split()
)
# Words in class and id names of parts that are not the article.
_WORDS = (
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|widget|footer|masthead"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommend\w*"
    r"|more[_-](?:stories|articles|posts|news|reading)|teasers?|discussions?|reactions?|comments?|respond|replies|disqus|pagination|pager|toolbar)"
)
_BOILERPLATE = re.compile(
    rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])|(?:^|\s)(?:navigation|complementary|contentinfo|search|dialog)(?:$|\s)", re.IGNORECASE
)
# An id is often the slug of a heading, such as `related-work`: each of its words must
# be one of these or say only where the part is.
_PLACE = r"(?:main|left|right|top|bottom|site|page|area|section|wrapper|container|box|block|list|thread|header|primary|secondary|\d+)"
_ID_WORD = re.compile(rf"(?P<other>{_WORDS})|{_PLACE}", re.IGNORECASE)
# Parts that are long running text and still not the article, wherever they are.
_OTHER_TEXT = re.compile(rf"(?:^|\s)(?:comments?|respond|replies|disqus|sidebar)(?:[_-]{_PLACE})*(?:$|\s)", re.IGNORECASE)
_DISCUSSION = re.compile(r"(?:^|[\s_-])(?:discussions?|reactions?)(?:$|[\s_-])", re.IGNORECASE)
# So many characters outside links are running text.
_RUNNING = 80
_MAX_PATH = 400
# Join keys that the pages of one host are spread over.
_HOST_PARTS = 64


class _Container:
    __slots__ = ("above", "tag", "path", "skipped", "in_article", "doubtful", "balance", "worth", "longest", "headline", "score", "wide", "blocks")

    def __init__(self, above: _Container | None, tag: str, path: str, skipped: bool, in_article: bool = False, doubtful: bool = False) -> None:
        self.above, self.tag, self.path, self.skipped, self.in_article, self.doubtful = above, tag, path, skipped, in_article, doubtful
        # Characters outside links less those in links, with all parts; running text of its own.
        self.balance = self.worth = self.longest = 0
        # Running text with all parts, and the container of the article that this is a part of.
        self.headline, self.score, self.wide, self.blocks = False, 0, self, []


def _step(path: str, tag: str, names: dict[str, str]) -> str:
    classes = ".".join(sorted(re.sub(r"\d+", "9", names.get("class", "")).split()))
    longer = f"{path}/{tag}.{classes}" if classes else f"{path}/{tag}"
    return longer if len(longer) <= _MAX_PATH else "#" + hashlib.md5(longer.encode("utf-8", "replace")).hexdigest()


def _slug_of_other_part(slug: str) -> bool:
    words = [_ID_WORD.fullmatch(w) for w in re.split(r"[\s_-]+", slug) if w]
    return all(words) and any(w["other"] for w in words)


def _by_name(tag: str, names: dict[str, str], in_article: bool) -> tuple[bool, bool]:
    """Whether the names of a part say that it is not the article, and whether they may
    be wrong, so that its content decides."""
    classes, slug = names.get("class", ""), names.get("id", "")
    if not (_BOILERPLATE.search(classes) or _BOILERPLATE.search(names.get("role", "")) or _slug_of_other_part(slug)):
        return False, False
    titled = tag == "section" or "section" in classes.split()
    certain = _OTHER_TEXT.search(classes) or not titled and _OTHER_TEXT.search(slug)
    # Papers have a section of that name, too.
    certain = certain or not in_article and _DISCUSSION.search(f"{classes} {slug}")
    doubtful = not certain and (in_article or titled)
    return not doubtful, doubtful


def _choose_headline(found: list[_Container]) -> None:
    """Of several headlines, keep those in the article, or else the last one before the running text."""
    with_one = [c for c in found if c.headline]
    kept = [c for c in with_one if c.in_article]
    if not kept and with_one:
        text = min((c.blocks[0][0] for c in found if c.longest >= _RUNNING), default=0)
        kept = [c for c in with_one if c.blocks[0][0] <= text][-1:] or with_one[:1]
    for c in with_one:
        c.headline = c in kept


def _settle(found: list[_Container]) -> None:
    """Skip doubtful parts that are short or mostly links; score and widen the others."""
    for c in reversed(found[1:]):
        c.above.balance += c.balance
    # A header outside the article is the site's, unless it has the only headline.
    header: dict[_Container, _Container] = {}
    for c in found[1:]:
        if not c.in_article and (c.tag == "header" or c.above in header):
            header[c] = header.get(c.above, c)
    only = not any(c.in_article or (c.headline and c not in header) for c in found)
    titled = {header[c] for c in header if c.headline} if only else set()
    for c in set(header.values()) - titled:
        c.skipped = True
    for c in found:
        c.skipped = c.skipped or (c.doubtful and c.balance < _RUNNING) or (c.above is not None and c.above.skipped)
        if c.skipped:
            c.blocks.clear()
            c.worth, c.longest, c.headline = 0, 0, False
        elif c.above is not None and (c.above.worth or (c.above.in_article and c.tag != "article")):
            c.wide = c.above.wide
    _choose_headline(found)
    for c in reversed(found):
        c.score += c.worth
        if c.above is not None:
            c.above.score += c.score


def _best(found: list[_Container]) -> _Container:
    """The smallest container around all running text and the headline. If most of the
    running text is in articles, the rest does not count."""
    least = max(1, min(_RUNNING, max(c.longest for c in found)))
    articles = 2 * sum(c.worth for c in found if c.in_article) > found[0].score
    held = {c: int((c.longest >= least or c.headline) and (c.in_article or not articles)) for c in found}
    for c in reversed(found[1:]):
        held[c.above] += held[c]
    # Those that hold everything lie in each other; the last one is the innermost.
    return [c for c in found if held[c] == held[found[0]]][-1].wide if held[found[0]] else found[0]


def containers(html: str | None) -> list[_Container]:
    """All containers of a page in page order; each text block is listed, with its
    position, under the innermost one."""
    html = html or ""
    root = _Container(None, "", "", False)
    stack, found = [root], [root]
    text: list[str] = []
    linked = at = number = 0
    in_link = in_headline = False
    opened: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked, number
        block = " ".join(unescape("".join(text)).split())
        if block:
            top = stack[-1]
            if not top.skipped:
                number += 1
                top.blocks.append((number, block))
                top.balance += len(block) - 2 * linked
                worth = max(0, len(block) - 2 * linked)
                top.worth += worth
                top.longest = max(top.longest, worth)
                top.headline = top.headline or (in_headline and worth > 0)
        text.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        piece = html[at : m.start()]
        at = m.end()
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            close_block()
            in_link, in_headline = False, tag == "h1" and not m["end"]
            if m["end"]:
                while opened[tag]:
                    top = stack.pop()
                    opened[top.tag] -= 1
                    if top.tag == tag:
                        break
            elif tag in _CONTAINERS or tag in _NOT_TEXT or tag in _LISTS:
                names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(m["attributes"])}
                above = stack[-1]
                skipped, in_article, doubtful = above.skipped or tag in _NOT_TEXT, above.in_article, False
                if tag in ("main", "article") or names.get("role", "").lower() == "main":
                    in_article = True
                elif tag != "body" and not skipped:
                    skipped, doubtful = _by_name(tag, names, in_article)
                # A list within a listed one is followed as well, to find the end of the outer one.
                if tag not in _LISTS or opened[tag] or (not above.skipped and (skipped or doubtful)):
                    stack.append(_Container(above, tag, _step(above.path, tag, names), skipped, in_article, doubtful))
                    found.append(stack[-1])
                    opened[tag] += 1
    text.append(html[at:])
    close_block()
    _settle(found)
    return found


def best_path(html: str | None) -> tuple[str | None, float]:
    """The path of the container with the running text, and how much it has."""
    best = _best(containers(html))
    return (best.path, best.score) if best.score > 0 else (None, 0.0)


def main_text(html: str | None, path: str | None) -> str:
    """The text blocks of the article at `path`, or in the page's own best container
    without it, and the headline with what stands directly beside it."""
    found = containers(html)
    inside = {c.wide for c in found if c.path == path and not c.skipped} or {_best(found)}
    blocks = []
    for c in found:
        # A long path is a hash and does not tell what lies above; the link does.
        if c.above in inside:
            inside.add(c)
        if c in inside or c.headline:
            blocks += c.blocks
    return "\n".join(block for _, block in sorted(blocks))


def _vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [best_path(h) for h in pdf["html"]]
        yield pd.DataFrame({"host": pdf["host"], "path": [p for p, _ in found], "score": [s for _, s in found]})


def _main_texts(html: Column, path: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(pages, paths.astype(object).where(paths.notna(), None))], dtype=object)

    return extract(html, path)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    Blocks of text are joined by line breaks, white space within them is one blank, and
    character references are decoded. A null or textless page has the text "". Pages
    without a host in their url follow their own layout. Of paths with equally many
    votes, the one with more text wins, then the first in order.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    votes = (
        pages.where("host is not null")
        .select("host", "html")
        .mapInPandas(_vote, "host string, path string, score double")
        .where("path is not null")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"), F.sum(F.round("score").cast("long")).alias("score"))
    )
    winners = votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), -F.col("score"), "path"))["path"].alias("path"))
    # A host may have a large share of all pages: its path is copied to several join keys.
    winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1))))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(_HOST_PARTS)).cast("int"))
    return (
        pages.join(winners, ["host", "part"], "left")
        .select("page_id", "url", _main_texts(F.col("html"), F.col("path")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_pages(spark, folder))
