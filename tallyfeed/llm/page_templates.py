"""The main text of web pages, without the text that pages of a host share.

Tags and texts that occur equally often on each page of a host have the same
occurrence vector and form an equivalence class. Classes that are large and
frequent enough are the host's template (Arasu and Garcia-Molina, "Extracting
Structured Data from Web Pages", 2003); what stands between is a slot. The words
between two tags are counted together, so a line of which some words change
from page to page is a slot as a whole.

Only texts that a page's own structure doesn't set apart as menus, adverts and
the like are counted and extracted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

#: Pages of a host with more than one in ``LARGE`` of all pages are dealt over
#: ``SPREAD`` parts on their way to the template. There are fewer than
#: ``LARGE`` such hosts.
LARGE, SPREAD = 200, 200
#: A class belongs to the template if it has at least so many tags and words, and
#: is on so many pages and on this share of the host's.
CLASS_SIZE, FEWEST_PAGES, MOST_PAGES = 3, 3, 0.5
#: A class with tags of its own is a layout, which may be on fewer of the pages.
LAYOUT_PAGES, LAYOUT_SHARE = 10, 0.01
#: A region is prose if at most this share of its text is links.
MOST_LINKS = 0.5

# Elements that open a region, start a new block of text, or hold no text.
_REGIONS = set("html head body main article section div nav header footer aside form table ul ol dl figure details dialog".split())
_BLOCKS = _REGIONS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption summary title option".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?<=/)>|<(script|style|noscript|template|textarea|select|button|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements and names (of classes, ids and roles) of regions beside the text.
_BESIDE = re.compile(
    r"(?:^|[>. _-])(?:head|nav|navigation|aside|footer|form|menu|sidebar|ads?|adverts?|advertisement|banner|sponsored|promo"
    r"|cookies?|consent|notice|alert|comments?|replies|related|share|social|breadcrumbs?|newsletter|subscribe|popup|modal|dialog)"
    r"(?=$|[>. _-])"
)
# Elements, and names of elements, that are beside the text whatever they hold.
_NEVER = {"head", "nav", "aside", "footer", "header", "dialog"}
_TALK = re.compile(r"(?:^|\.)(?:comments?|replies)(?:[-_](?:list|section|area|thread|wrapper|container))?(?=$|\.)")


def blocks(html: str | None) -> tuple[list[tuple[int, str, str]], list[tuple[int, str, int]]]:
    """The page's regions (number of the outer region, element, its names) and
    its blocks of text in order: the number of their region, the text with
    single spaces, and how many of its characters are links."""
    regions: list[tuple[int, str, str]] = [(0, "", "")]
    found: list[tuple[int, str, int]] = []
    path = [0]
    parts: list[str] = []
    linked = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((path[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html or ""):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                linked += len(token[0]) * in_link
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = int(not token[2])
        if tag in _REGIONS:
            if not token[2]:
                names = " ".join(["".join(filter(None, m.groups())) for m in _NAMED.finditer(token[4])]).lower().split()
                regions.append((path[-1], tag, ".".join(names)))
                path.append(len(regions) - 1)
            elif any(regions[i][1] == tag for i in path):
                while regions[path.pop()][1] != tag:
                    pass
    close_block()
    return regions, found


def _mostly_text(found: list[tuple[int, str, int]]) -> bool:
    return sum(linked for _, _, linked in found) <= MOST_LINKS * sum(len(text) for _, text, _ in found)


def main_blocks(regions: list[tuple[int, str, str]], found: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks of a page's articles if there are any, else of all its prose.

    An element's name can set it apart only if it holds no more than half of the
    page's prose. If that leaves no article, names of elements around articles
    don't count either.
    """
    held = [0] * len(regions)
    for region, text, linked in found:
        held[region] += len(text) - linked
    for i in range(len(regions) - 1, 0, -1):
        held[regions[i][0]] += held[i]
    in_main, never, beside, apart = [False], [False], [False], [False]
    for i, (outer, tag, names) in enumerate(regions[1:], 1):
        article, page = tag in ("article", "main"), tag in ("html", "body")
        fixed = not page and (tag in _NEVER and not (tag == "header" and in_main[outer]) or bool(_TALK.search(names)))
        own = fixed or not page and 2 * held[i] <= held[0] and bool(_BESIDE.search(f"{tag}.{names}"))
        in_main.append(in_main[outer] or article)
        never.append(never[outer] or fixed)
        beside.append(beside[outer] or own)
        apart.append(own or never[outer] or (apart[outer] and not article))
    for aside in (beside, apart):
        articles = [x for x in found if in_main[x[0]] and not aside[x[0]]]
        if articles and _mostly_text(articles):
            return articles
    chars, links = Counter(), Counter()
    for region, text, linked in found:
        chars[region] += len(text)
        links[region] += linked
    prose = [chars[0] > 0 and links[0] <= MOST_LINKS * chars[0]]
    for i, (outer, _, _) in enumerate(regions[1:], 1):
        within = prose[outer] and regions[outer][1] not in ("", "html", "body")
        prose.append(within or (chars[i] > 0 and links[i] <= MOST_LINKS * chars[i]))
    return [x for x in found if prose[x[0]] and not beside[x[0]]]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _paths(regions: list[tuple[int, str, str]]) -> list[int]:
    """A hash of the elements around and including each region."""
    paths = [0]
    for outer, tag, _ in regions[1:]:
        paths.append(_hash(f"{paths[outer]}>{tag}"))
    return paths


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each tag and each text of the main blocks is on a page."""
    for batch in batches:
        rows = []
        for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
            regions, found = blocks(html)
            paths, chosen = _paths(regions), main_blocks(regions, found)
            longest = sorted({text for _, text, _ in chosen}, key=lambda text: (-len(text), text))[:3]
            content = _hash("\n".join(longest))
            names = [_hash(f"{tag}.{name}") for _, tag, names in regions for name in names.split(".") if name]
            rows += [(host, page, token, n, 0, content, False) for token, n in Counter(paths + names).items()]
            texts = Counter((region, text) for region, text, _ in chosen)
            counts, repeated = Counter(), set()
            for (region, text), n in texts.items():
                counts[paths[region], text] += n
                if n > 1:
                    repeated.add((paths[region], text))
            rows += [(host, page, _hash(f"{x[0]} {x[1]}"), n, len(x[1].split()), content, x in repeated) for x, n in counts.items()]
        columns = list(zip(*rows)) or [[]] * 7
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _COUNTED.types)], _COUNTED.names)


_COUNTED = pa.schema(
    [("host", pa.string()), *((c, pa.int64()) for c in ("page", "token", "n", "words", "content")), ("repeated", pa.bool_())]
)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))


def host_templates(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per host with a template: ``host`` and ``texts``, hashes of the
    texts in it with the elements around them. ``rows`` has ``host`` and
    ``html``, and ``sizes`` each host's ``count`` of pages.

    A text is no part of a template if some region holds it twice, or if all
    pages with it have the same longest texts: these are copies of one page.
    Counts are added up per token before pages of a host come together. Texts of
    a template are on a fixed share of the pages, so their number doesn't grow
    with the host.
    """
    pages = rows.select("host", F.monotonically_increasing_id().alias("page"), "html")
    counted = pages.mapInArrow(
        _count_tokens, "host string, page long, token long, n long, words long, content long, repeated boolean"
    )
    # Equal combined hashes of (page, count): equal occurrence vectors.
    tokens = counted.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"),
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.max("words").alias("words"),
        (F.min("content") != F.max("content")).alias("differ"),
        F.max("repeated").alias("repeated"),
    )
    classes = (
        tokens.where((F.col("pages") >= FEWEST_PAGES) & F.col("differ") & ~F.col("repeated"))
        .groupBy("host", "vector")
        .agg(
            F.first("pages").alias("pages"),
            F.sum(F.greatest("words", F.lit(1))).alias("size"),
            (F.min("words") == 0).alias("layout"),
            F.collect_list(F.when(F.col("words") > 0, F.col("token"))).alias("texts"),
        )
        .where((F.col("size") >= CLASS_SIZE) & (F.size("texts") > 0))
    )
    of_layout = F.col("layout") & (F.col("pages") >= LAYOUT_PAGES) & (F.col("pages") >= LAYOUT_SHARE * F.col("count"))
    return (
        classes.join(sizes, "host")
        .where((F.col("pages") >= MOST_PAGES * F.col("count")) | of_layout)
        .groupBy("host")
        .agg(F.flatten(F.collect_list("texts")).alias("texts"))
    )


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id and url (under their names), ``text``
    (one block a line) and ``n_chars``.

    A page of which the host's template holds all text keeps it. Null and empty
    pages have an empty text; pages without a host are taken as one host.
    """

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        texts = []
        for html, template in zip(htmls, templates):
            regions, found = blocks(html)
            chosen = main_blocks(regions, found)
            if template is not None:
                shared, paths = set(template.tolist()), _paths(regions)
                chosen = [x for x in chosen if _hash(f"{paths[x[0]]} {x[1]}") not in shared] or chosen
            texts.append("\n".join([text for _, text, _ in chosen]))
        return pd.Series(texts, dtype="object")

    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host")
    )
    sizes = saved(rows.groupBy("host").count(), "host-sizes")
    total = sizes.agg(F.sum("count")).first()[0] or 0
    large = F.broadcast(sizes.where(F.col("count") * LARGE > total).select("host", F.lit(True).alias("large")))
    dealt = rows.join(large, "host", "left").withColumn(
        "part", F.when(F.col("large"), F.monotonically_increasing_id() % SPREAD).otherwise(F.lit(0))
    )
    last_part = F.when(F.col("large"), F.lit(SPREAD - 1)).otherwise(F.lit(0)).cast("long")
    templates = (
        host_templates(rows, sizes)
        .join(large, "host", "left")
        .select("host", "texts", F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("part"))
    )
    joined = dealt.join(templates, ["host", "part"], "left")
    with_text = joined.select("id", "url", extracted("html", "texts").alias("text"))
    return with_text.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, tables_dir, "pages"))
