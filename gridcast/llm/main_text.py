"""Main text of web pages, by wrappers induced from the pages of each host.

Pages of a host share a template. The structure that most of its pages have is the host's wrapper; all
other structures are aligned with it by simple tree matching. A place where most pages have a text of their
own holds content, one with few different texts or with links belongs to the template. The main text is
everything in the smallest element around all content places, so a heading that never changes stays between
texts that do. Comments and adverts vary too, so elements that are marked as such are left out, and an
element marked as article that holds content is kept whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.page_tree import Node, align, parents_of, read_page, shape_of
from gridcast.session import checkpointed

#: The elements around a text, outermost first, and the text.
Block = tuple[tuple[Node, ...], str]

#: Elements, and words of a class, id or role, that mark what is not main text.
ASIDE_TAGS = set("nav aside footer form button select dialog menu head figcaption".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer disqus footer legal login menu"
    " modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}
#: Elements that hold the whole page.
PAGE_TAGS = {"#page", "html", "body"}
#: Wrappers of all hosts together up to so many characters are sent to all tasks.
SENT_CHARS = 50_000_000

_SLOT = "struct<place: int, text: long, links: boolean>"


def _is_aside(path: tuple[Node, ...]) -> bool:
    in_main = False
    for node in path:
        if node.tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(node.names) and node.tag not in ("html", "body", *MAIN_TAGS):
            return True
        if node.tag == "header" and not in_main:
            return True
        in_main |= node.tag in MAIN_TAGS
    return False


def _blocks(html: str) -> tuple[str, list[Block]]:
    """The page's shape and its blocks, without those that are marked as something else than main text."""
    root, blocks = read_page(html)
    return shape_of(root), [block for block in blocks if not _is_aside(block[0])]


@lru_cache(maxsize=4096)
def _holder(wrapper: str, content: tuple[int, ...]) -> int | None:
    """The wrapper's smallest element around all places with content, unless that is the whole page."""
    parents, ways = parents_of(wrapper), []
    for place in content:
        way = [place]
        while parents[way[-1]] >= 0:
            way.append(parents[way[-1]])
        ways.append(way[::-1])
    common = [steps[0] for steps in zip(*ways) if len(set(steps)) == 1]
    labels = re.findall(r"([^() ]+)\(", wrapper)
    return common[-1] if common and labels[common[-1]].split(".")[0] not in PAGE_TAGS else None


def main_blocks(shape: str, blocks: list[Block], wrapper: str, content: tuple[int, ...]) -> list[str]:
    """The texts of the blocks that are main text, by the wrapper and its places with content."""
    partner = align(shape, wrapper) if content else {}
    found = [i for i, (path, _) in enumerate(blocks) if partner.get(path[-1].place) in content]
    if found:
        holder = _holder(wrapper, content)
        if holder is None:  # the template before and after the content goes
            own = [i for i, (path, _) in enumerate(blocks) if partner.get(path[-1].place) in (None, *content)]
            kept = range(own[0], own[-1] + 1)
        else:
            kept = [i for i, (path, _) in enumerate(blocks) if any(partner.get(node.place) == holder for node in path)]
    else:
        kept = range(len(blocks))
    articles = {id(node) for i in kept for node in blocks[i][0] if node.tag in MAIN_TAGS}
    if articles:
        return [text for path, text in blocks if any(id(node) in articles for node in path)]
    return [blocks[i][1] for i in kept]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id``, ``url`` and ``text``, its blocks in order, one per line.

    A null or empty page has an empty text. Pages without a readable host share one wrapper. Repeated
    rows stay. A page without content by its host's wrapper, as one of many copies, is judged by its marks.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_col).cast("string")), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    wrappers = checkpointed(_wrappers(rows))
    small = (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= SENT_CHARS
    rows = rows.join(F.broadcast(wrappers) if small else wrappers, "host", "left").select("id", "url", "html", "wrapper", "content")
    return rows.mapInArrow(_extracted, rows.select("id", "url", F.lit("").alias("text")).schema)


def _wrappers(rows: DataFrame) -> DataFrame:
    """Each host's ``wrapper``, and its places with ``content``. Copies of a page count once."""
    pages = rows.select("host", "html").mapInArrow(_slots, f"host string, shape string, slots array<{_SLOT}>").distinct()
    pages = checkpointed(pages)
    shapes = pages.groupBy("host", "shape").agg(F.count("*").alias("pages"))
    wrapper = shapes.groupBy("host").agg(F.max(F.struct("pages", "shape"))["shape"].alias("wrapper"))
    places = shapes.join(wrapper, "host").select("host", "shape", "wrapper").mapInArrow(_aligned, "host string, shape string, place int, partner int")
    texts = pages.select("host", "shape", F.inline("slots")).groupBy("host", "shape", "place", "text").agg(F.count("*").alias("pages"), F.count_if("links").alias("links"))
    texts = texts.join(places, ["host", "shape", "place"]).groupBy("host", "partner", "text").agg(F.sum("pages").alias("pages"), F.sum("links").alias("links"))
    slots = texts.groupBy("host", "partner").agg(F.count("*").alias("texts"), F.sum("pages").alias("pages"), F.sum("links").alias("links"))
    slots = slots.where("2 * texts > pages and 2 * links < pages").groupBy("host").agg(F.sort_array(F.collect_list("partner")).alias("content"))
    return wrapper.join(slots, "host")


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of what each page has in each place of its shape, and whether that is mostly links."""
    for batch in batches:
        found = []
        for host, html in zip(*(column.to_pylist() for column in batch.columns)):
            shape, blocks = _blocks(html or "")
            places: dict[int, list[Block]] = {}
            for path, text in blocks:
                places.setdefault(path[-1].place, []).append((path, text))
            slots = []
            for place, own in places.items():
                links = 2 * sum(node.linked for node in {id(path[-1]): path[-1] for path, _ in own}.values()) > sum(len(text) for _, text in own)
                text = xxhash.xxh64_intdigest("\n".join(text for _, text in own).encode("utf-8", "replace")) - (1 << 63)
                slots.append({"place": place, "text": text, "links": links})
            found.append({"host": host, "shape": shape, "slots": slots})
        slot = pa.struct([("place", pa.int32()), ("text", pa.int64()), ("links", pa.bool_())])
        yield pa.RecordBatch.from_pylist(found, pa.schema([("host", pa.string()), ("shape", pa.string()), ("slots", pa.list_(slot))]))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of each shape with their partners in the host's wrapper."""
    for batch in batches:
        for host, shape, wrapper in zip(*(column.to_pylist() for column in batch.columns)):
            partner = align(shape, wrapper)
            columns = [pa.array([value] * len(partner), pa.string()) for value in (host, shape)]
            columns += [pa.array(places, pa.int32()) for places in (list(partner), list(partner.values()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "shape", "place", "partner"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, wrapper, content in zip(*(batch.column(c).to_pylist() for c in ("html", "wrapper", "content"))):
            texts.append("\n".join(main_blocks(*_blocks(html or ""), wrapper or "", tuple(content or ()))))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])
