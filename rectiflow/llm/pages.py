"""Main text of web pages, with templates of their sites removed.

A page is read as elements and text.  The text of every innermost block is hashed
with its element, and Spark counts, per host, beside how many different articles
each such subtree stands; those seen beside many are parts of the site's template
and go.  An article that is copied to many pages keeps its text, since it always
stands beside itself.  Inside an article, plain elements, without attributes, are
what authors write and always stay, however often they recur.  Others are hashed
with their attributes and must stand in half of the host's articles to go.

Menus, adverts, forms and the like also go by their element or class names,
which is all there is to go by on a site with few pages.  A page with an article
or main element gives what these hold; any other page gives what is left.

Null and empty pages have an empty text.  Pages with equal or null ids are all
kept, and pages without a url count as one site.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from rectiflow.llm.text import map_arrow, slices
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

# A subtree beside so many different articles of a host belongs to its template.
TEMPLATE_PAGES = 5
# Inside articles, it must stand in this share of the host's articles as well.
TEMPLATE_SHARE = 0.5

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""",
                    re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW_TEXT = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "math", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "audio", "video"}
MAIN = {"article", "main"}
# Parts of class names, ids and roles that mark an element as no part of an article.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "adsense", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"}
# Of these, the ones that an article element itself can have.
ASIDE_ARTICLES = {"ad", "advert", "advertisement", "comment", "comments", "promo", "related", "sponsored"}
HOST = re.compile(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)")
PAGE_SCHEMA = ("page_id BIGINT, url STRING, host STRING, article BIGINT, subtrees ARRAY<BIGINT>, in_article BOOLEAN, "
               "blocks ARRAY<STRUCT<text: STRING, subtree: BIGINT, plain: BOOLEAN>>")


def long_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2 ** 63


def aside(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is no part of an article, by its name and classes."""
    if tag in DROPPED or tag == "header" and not in_main:
        return True
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    names = {part for found in NAMES.findall(attributes) for part in re.split(r"[\s_-]+", "".join(found).lower())}
    if tag == "article":
        return bool(names & ASIDE_ARTICLES)
    return bool(names & ASIDE_NAMES) or not in_main and "header" in names


def page_blocks(html: str | None) -> list[tuple[str, bool, bool, str]]:
    """(text, in an article, not aside, innermost block element) of each block.
    In an article, the element comes with its attributes."""
    blocks: list[tuple[str, bool, bool, str]] = []
    # Open elements: name, whether in an article, whether aside, attributes.
    stack: list[tuple[str, bool, bool, str]] = [("", False, False, "")]
    held: list[str] = []
    html = html or ""

    def flush() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            tag, *_, attributes = next((s for s in reversed(stack) if s[0] not in INLINE), stack[0])
            in_main = stack[-1][1]
            element = " ".join(["article", tag, *attributes.split()]) if in_main else tag
            blocks.append((text, in_main, not stack[-1][2], element))

    at = 0
    while found := MARKUP.search(html, at):
        held.append(unescape(html[at:found.start()]))
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            held.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                # An aside element that ends takes its inline text with it.
                if any(s[2] for s in stack[depth:]) and not stack[depth - 1][2]:
                    flush()
                del stack[depth:]
        elif tag in RAW_TEXT:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and any(s[0] == tag for s in stack[-4:]):
                last = max(i for i, s in enumerate(stack) if s[0] == tag)
                if not any(s[0] in ("ul", "ol", "table", "dl", "div", "section") for s in stack[last:]):
                    del stack[last:]
            _, in_main, is_aside, _ = stack[-1]
            now_aside = is_aside or aside(tag, attributes, in_main)
            if now_aside and not is_aside:
                flush()
            stack.append((tag, in_main or tag in MAIN and not now_aside, now_aside, attributes))
    held.append(unescape(html[at:]))
    flush()
    return blocks


def parsed(pages: DataFrame) -> DataFrame:
    """Hashes of every page's subtrees and one of its longest block, which stands
    for the article, with the blocks that may belong to the page's text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("subtree", pa.int64()), ("plain", pa.bool_())]))
        for batch in slices(batches, 64):
            hosts, articles, subtrees, within, rows = [], [], [], [], []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found = HOST.match(url or "")
                hosts.append(found[1].lower() if found else "")
                blocks = page_blocks(html)
                in_article = any(main and kept for _, main, kept, _ in blocks)
                within.append(in_article)
                articles.append(long_hash(max((b[0] for b in blocks if not in_article or b[1] and b[2]), key=len,
                                              default="")))
                hashed = [long_hash(f"{element}>{text}") for text, *_, element in blocks]
                subtrees.append([subtree for subtree, (_, main, kept, _) in zip(hashed, blocks, strict=True)
                                 if kept or not main])
                rows.append([{"text": text, "subtree": subtree, "plain": len(element.split()) == 2}
                             for (text, main, kept, element), subtree in zip(blocks, hashed, strict=True)
                             if kept and (main or not in_article)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hosts), pa.array(articles, pa.int64()),
                 pa.array(subtrees, pa.list_(pa.int64())), pa.array(within, pa.bool_()), pa.array(rows, kind)],
                ["page_id", "url", "host", "article", "subtrees", "in_article", "blocks"])

    return map_arrow(pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html"), work, PAGE_SCHEMA)


def main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` (blocks joined by line ends) and ``n_chars``
    of each row of ``pages`` (``page_id``, ``url``, ``html``)."""
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "main_text")
    stored = read_written(spark, parsed(pages).withColumn("row", F.monotonically_increasing_id()), f"{folder}/pages")

    hosts = stored.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("host_articles"))
    # Both tables are written first: where they are small, Spark then sends them
    # to the pages, and texts stay where they are.
    templates = read_written(
        spark, stored.select("host", "article", F.explode("subtrees").alias("subtree")).distinct()
        .groupBy("host", "subtree").agg(F.count("*").alias("articles"))
        .where(F.col("articles") >= template_pages).join(hosts, "host")
        .select("host", "subtree",
                (F.col("articles") >= TEMPLATE_SHARE * F.col("host_articles")).alias("common")),
        f"{folder}/templates")
    # A page's list is never longer than the page.
    removed = read_written(
        spark, stored.select("row", "host", "in_article", F.inline("blocks")).drop("text")
        .join(templates, ["host", "subtree"])
        .where(~F.col("in_article") | F.col("common") & ~F.col("plain"))
        .groupBy("row").agg(F.collect_set("subtree").alias("removed")), f"{folder}/removed")

    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("removed", b["subtree"]), F.lit(False)))
    return (stored.select("row", "page_id", "url", "blocks").join(removed, "row", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
