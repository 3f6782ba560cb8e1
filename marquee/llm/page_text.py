"""The main text of web pages, by the template that the pages of a host share.

A page is read as elements and runs of text, each with its path in the page. Those that occur equally
often on every page of a host form an equivalence class. A class is valid if its texts lie inside an
element of the same class: they come with the page's structure, not with what an author wrote. Valid
classes nest along their paths into the host's template. What is left are its slots; the main text is
in those slots that don't belong to menus, adverts or other furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comments
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)"  # no text of the page inside
    r"|<(/?)([a-z][^\s/>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>"  # tags
    r"|<[!?/a-z][^>]*+(?:>|\Z)",  # declarations and broken tags
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([a-z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
#: Elements within a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
FURNITURE = frozenset("head nav header footer aside form button select menu dialog".split())
#: Words in the class, id or role of elements that hold something other than the main text.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer header login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)


class Block(NamedTuple):
    """A run of text between two block elements: its path, its text and what it is part of."""

    path: str
    text: str
    furniture: bool
    article: bool
    linked: bool


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in ("html", "body", "main"):
        return False
    if name in FURNITURE and not (name == "header" and in_article):
        return True
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        for label in value.split() if key in ("class", "id", "role") else ():
            words = re.findall("[a-z]+", label)
            if FURNITURE_NAMES.intersection(words) and not {"has", "no", "with", "without"}.intersection(words):
                if not (in_article and "header" in words):
                    return True
    return False


def read_page(page: str) -> tuple[list[str], list[Block]]:
    """The paths of a page's block elements and its blocks of text, both in page order."""
    elements, blocks = [""], []
    # Open elements: name, path, whether part of the furniture, whether part of an article.
    stack = [("", "", False, False)]
    parts: list[str] = []
    sizes = [0, 0]
    in_link = False
    at = 0

    def add(text: str) -> None:
        if text:
            parts.append(html.unescape(text) if "&" in text else text)
            sizes[in_link] += len(text.strip())

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            _, path, furniture, article = stack[-1]
            blocks.append(Block(path, text, furniture, article, sizes[1] > sizes[0]))
        parts.clear()
        sizes[:] = 0, 0

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = not found[2] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if depth:
                del stack[depth:]
            continue
        if name == "body":
            del stack[1:]
        ended = SIBLINGS.get(name, "p").split()
        while stack[-1][0] in ended:
            stack.pop()
        _, path, furniture, article = stack[-1]
        path = f"{path}/{name}"
        elements.append(path)
        if name not in VOID:
            article = article or name in ("article", "main")
            stack.append((name, path, furniture or _is_furniture(name, found[4], article), article))
    add(page[at:])
    close()
    return elements, blocks


def text_key(block: Block) -> int:
    """A number for the block's path and text."""
    return int.from_bytes(blake2b(f"{block.path}\0{block.text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The page's text in the slots of its host's template.

    Where the page marks an article, its slots are those inside; elsewhere blocks that are mostly links
    are left out. A template that accounts for half of the text is no template: the pages are copies.
    """
    slots = [block for block in read_page(page)[1] if not block.furniture]
    if template:
        filled = [block for block in slots if text_key(block) not in template]
        if 2 * sum(len(block.text) for block in filled) > sum(len(block.text) for block in slots):
            slots = filled
    if any(block.article for block in slots):
        return "\n".join(block.text for block in slots if block.article)
    return "\n".join(block.text for block in slots if not block.linked)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def host_templates(pages: DataFrame, support: int = 10, share: float = 0.1) -> DataFrame:
    """``host`` and ``template``: keys of the texts that belong to the template of its pages.

    Vectors of occurrences are compared by their sums of hashes, which tasks add up in part before any
    shuffle. Only classes on at least ``support`` pages and that ``share`` of a host's pages count. So a
    template never holds more than a few average pages do. Hosts without such texts have no row.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, list[int]] = {}
            for host, page_key, page in zip(*batch.columns):
                host, page_key = host.as_py(), page_key.as_py()
                elements, blocks = read_page(page.as_py())
                counts: dict[tuple, int] = {}
                for token in [*((path, None) for path in elements), *((block.path, text_key(block)) for block in blocks if not block.furniture)]:
                    counts[token] = counts.get(token, 0) + 1
                for token, count in counts.items():
                    mark = hash((page_key, count)) & (2**64 - 1)
                    held = seen.setdefault((host, *token), [0, 0, 0])
                    held[0] += 1
                    held[1] += mark & 0xFFFFFFFF
                    held[2] += mark >> 32
            if seen:
                columns = [*zip(*seen), *zip(*seen.values())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(column, kind) for column, kind in zip(columns, [pa.string(), pa.string(), *[pa.int64()] * 4])
                ], names=["host", "path", "text_key", "pages", "low", "high"])

    page_key = F.xxhash64(F.col("page_id").cast("string"), "url")
    rows = pages.select(_host(F.col("url")).alias("host"), page_key.alias("page_key"), F.coalesce("html", F.lit("")).alias("html"))
    found = rows.mapInArrow(occurrences, "host string, path string, text_key long, pages long, low long, high long")
    tokens = found.groupBy("host", "path", "text_key").agg(F.sum("pages").alias("pages"), F.struct(F.sum("low"), F.sum("high")).alias("vector"))
    tokens = stored(tokens.where(F.col("pages") >= support), "page-tokens")
    elements = tokens.where("text_key is null").select("host", "vector", F.col("path").alias("around"))
    sizes = tokens.where("text_key is null and path = ''").select("host", F.col("pages").alias("host_pages"))
    steps = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    texts = tokens.where("text_key is not null").join(sizes, "host").where(F.col("pages") >= share * F.col("host_pages"))
    valid = texts.select("host", "vector", "text_key", F.explode(around).alias("around")).join(elements, ["host", "vector", "around"])
    return valid.groupBy("host").agg(F.collect_set("text_key").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole html.

    Blocks come in page order, one to a line; references are decoded and white space inside a block
    becomes one space. A missing or empty page has an empty text. Pages without a url form a host of
    their own; repeated rows are returned as often as they occur. Hosts of few pages have no template texts;
    their furniture is known by its elements and names alone.
    """
    templates = stored(host_templates(pages), "page-templates").withColumnRenamed("host", "template_host")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.join(templates, _host(F.col("url")) == F.col("template_host"), "left").select("page_id", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), frozenset(template.as_py() or ())) for page, template in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())
            ], names=["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
