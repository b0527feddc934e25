"""Main text of web pages, without the templates of their sites.

The container elements of every page are hashed with all they hold, and the
hashes are counted per host.  Subtrees that recur beside several main texts of a
host are its template and are deleted; copies of one text count once, and
nothing inside an ``article`` or ``main`` element is template.  Menus, adverts and the like whose text changes
from page to page are told by their elements and names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.page_blocks import Page, read_page
from tagreach.llm.tables import Stage
from tagreach.llm.words import small_batches

# A subtree is part of the template from this many pages of different main texts on.
LEAST_PAGES = 5
MAIN = frozenset(["article", "main"])
# Elements beside the main text.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog button select".split())
# Parts of class names, ids and roles that mark elements beside the main text.
ASIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted recommended related replies respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())


def _candidates(page: Page) -> list[int]:
    """Containers that may belong to a template: not the page, nor its main text."""
    return [i for i, e in enumerate(page.elements)
            if e.tag not in MAIN and e.tag not in ("", "html", "head", "body") and e.last > e.first]


def _wrappers(page: Page, amount: list[int]) -> set[int]:
    """Elements around the main text, which stay whatever they are called.

    They hold most of what ``article`` and ``main`` elements hold, or, on a page
    without these, nearly all text.
    """
    inside = [0] * (len(page.blocks) + 1)  # text of article and main elements before each block
    within = set()
    for e in page.elements:
        if e.tag in MAIN:
            within.update(range(e.first, e.last))
    for i in range(len(page.blocks)):
        inside[i + 1] = inside[i] + (len(page.blocks[i]) if i in within else 0)
    share, total = (2, inside) if inside[-1] else (1.1, amount)
    return {i for i, e in enumerate(page.elements) if e.tag not in MAIN
            and share * (total[e.last] - total[e.first]) > total[-1]
            and not any(page.elements[k].tag in MAIN for k in _above(page, i))}


def _above(page: Page, i: int) -> Iterator[int]:
    while (i := page.elements[i].parent) >= 0:
        yield i


def _kept(page: Page, template: frozenset[bytes] = frozenset()) -> tuple[list[bool], list[bool]]:
    """Whether each block belongs to the main text, and whether ``article`` or ``main`` holds it."""
    beside: list[bool] = []
    central: list[bool] = []
    amount = [0]
    for block in page.blocks:
        amount.append(amount[-1] + len(block))
    wrappers = _wrappers(page, amount)
    repeated = {i for i in _candidates(page) if page.elements[i].digest in template
                and 2 * (amount[page.elements[i].last] - amount[page.elements[i].first])
                < amount[-1]} if template else set()
    for i, e in enumerate(page.elements):
        above = e.parent >= 0
        in_main = above and central[e.parent]
        named = (e.tag in ASIDE_TAGS or e.tag == "header" and not in_main
                 or e.tag not in ("body", "html", *MAIN) and bool(e.names & ASIDE_NAMES))
        beside.append(above and beside[e.parent] or named and i not in wrappers
                      or i in repeated and not in_main)
        central.append(in_main or e.tag in MAIN and not beside[-1])
    held = [central[i] for i in page.inside]
    anywhere = not any(held)
    return [not beside[i] and (anywhere or central[i]) and not names & ASIDE_NAMES
            for i, names in zip(page.inside, page.names)], held


def main_text(page: Page, template: frozenset[bytes] = frozenset()) -> str:
    """Join the blocks of the main text by line feeds.

    The main text is what ``article`` or ``main`` elements hold, or else the
    whole page.  A recurring subtree with most of that text is no template but
    the text of a copied page, and stays.
    """
    return "\n".join(b for b, kept in zip(page.blocks, _kept(page, template)[0]) if kept)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtrees of each page, its main text, and whether that changes without the subtree."""
    for batch in small_batches(batches, "html"):
        rows = []
        for key, host, html in zip(batch.column("page").to_pylist(),
                                   batch.column("host").to_pylist(), batch.column("html")):
            page = read_page(html.as_py())
            kept, held = _kept(page)
            text = blake2b("\n".join(b for b, k in zip(page.blocks, kept) if k).encode(
                "utf-8", "replace"), digest_size=8).digest()
            found: dict[bytes, bool] = {}
            for i in _candidates(page):
                e = page.elements[i]
                found[e.digest] = found.get(e.digest, False) or any(
                    kept[e.first:e.last]) or any(held[e.first:e.last])
            rows.extend((key, host, subtree, text, matters) for subtree, matters in found.items())
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_pydict({
            "page": pa.array(columns[0], pa.int64()), "host": pa.array(columns[1], pa.string()),
            "subtree": pa.array(columns[2], pa.binary()), "text": pa.array(columns[3], pa.binary()),
            "matters": pa.array(columns[4], pa.bool_())})


def page_templates(pages: DataFrame, stage: Stage) -> DataFrame:
    """Template subtrees in the main text of each page: ``page``, ``template`` (digests).

    Pages without any are left out, so this table is mostly small.
    """
    found = stage.keep(pages.select("page", "host", "html").mapInArrow(
        _subtrees, "page long, host string, subtree binary, text binary, matters boolean"))
    recurring = found.select("host", "subtree", "text").distinct().groupBy("host", "subtree").agg(
        F.count("*").alias("texts")).where(F.col("texts") >= LEAST_PAGES).drop("texts")
    return found.where("matters").join(recurring, ["host", "subtree"]).groupBy("page").agg(
        F.collect_set("subtree").alias("template"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        texts = [main_text(read_page(html.as_py()), frozenset(template or ()))
                 for html, template in zip(batch.column("html"),
                                           batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_pydict({
            "page_id": batch.column("page_id"), "url": batch.column("url"),
            "text": pa.array(texts, pa.string())})


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url`` and ``text`` for each row, repeated rows
    included.  A page without html or main text gives an empty text.  Pages
    without a valid address count as one host.
    """
    stage = Stage(spark, "main-text")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.lower(
        F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))).alias("host"))
    # Equal pages of a host share a key and a template.
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    templates = stage.keep(page_templates(pages, stage))
    return pages.join(templates, "page", "left").select(
        "page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id long, url string, text string")
