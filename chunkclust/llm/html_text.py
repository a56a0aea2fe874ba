"""Main text of web pages, through wrappers inferred per host.

A page is a stream of text blocks, each named by its block elements.  The
streams of a host are aligned one after another into a regular expression
without alternatives, the host's wrapper: what only some pages have becomes
optional, what recurs in a row becomes a repeated group, and every block falls
into a text slot.  A slot that reads the same on all its pages, though the
pages differ, belongs to the template and not to the article.

A page's text is what its varying slots hold, without menus, headers, footers,
sidebars, notices, adverts, forms and reader comments.  On hosts that mark
most of their varying text as ``article`` or ``main``, only those elements
count; a page without them gives all its varying slots.

A slot needs three pages to count as template, and a page's main headline
never does.  Pages without a host share no template.  Null pages and pages
without text give an empty text.  Repeated rows get equal results; an empty
table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkclust.llm.set_join import save
from chunkclust.llm.text import slices
from chunkclust.session import ship_package, table_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
#: Elements that start a block; all others run on inside one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section select summary table tbody td tfoot th thead tr ul""".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog select".split())
_BOILERPLATE_NAMES = re.compile(
    r"(?<![^-_ ])(?<!has[-_])(?<!with[-_])(?<!no[-_])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar"
    r"|cookie\w*|consent|notice|popup|modal|newsletter|subscribe|share|social|related|recommended|comments?|disqus|replies|respond)(?![^-_ ])", re.I)
_MAIN = frozenset(("article", "main"))
_CLOSED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of every text block, in page order; the path names the block elements around it."""
    stack, out, run, at = [], [], [], 0

    def close() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            out.append(("/".join(stack), text))
        run.clear()

    for m in _TOKEN.finditer(page):
        run.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        names = [s.split(".")[0] for s in stack]
        if m[2]:
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag):]
            continue
        if "p" in names[-1:]:
            stack.pop()
        elif names and names[-1] in _CLOSED_BY_SAME.get(tag, ()):
            stack.pop()
            if tag == "tr" and names[-1] != "tr" and len(names) > 1 and names[-2] == "tr":
                stack.pop()
        if tag != "hr":
            name = " ".join(a or b or c for a, b, c in _NAME.findall(m[4])) if m[4] else ""
            stack.append(f"{tag}.{re.sub(r'[^A-Za-z_ -]+', '', name)}" if name else tag)
    run.append(page[at:])
    close()
    return out


@lru_cache(maxsize=1 << 14)
def main_part(path: str) -> bool | None:
    """Whether a block lies in an ``article`` or ``main`` element; None for menus, notices and other boilerplate.

    The body and the outermost article are never judged by their names, which
    often tell of other parts of the page, and an article may have a header.
    """
    inside = False
    for step in path.split("/"):
        tag, _, name = step.partition(".")
        if tag == "body" or (tag in _MAIN and not inside):
            inside = inside or tag in _MAIN
            continue
        found = {m[1].lower() for m in _BOILERPLATE_NAMES.finditer(name)} | ({tag} & _BOILERPLATE_TAGS)
        if found - ({"header"} if inside else set()):
            return None
    return inside


class Slot(NamedTuple):
    """A text slot of a wrapper, with what its pages have in it."""

    path: str
    optional: bool = False
    repeats: int = 0  # length of the group that it repeats in
    pages: int = 1
    chars: int = 0
    low: int = 0  # smallest and largest hash of its texts: equal if the text never varies
    high: int = 0
    low_page: int = 0  # the same for the longest other blocks of its pages: equal if the pages may be copies
    high_page: int = 0

    def join(self, other: Slot, same_page: bool = False, repeats: int = 0) -> Slot:
        pages = max(self.pages, other.pages) if same_page else self.pages + other.pages
        return Slot(self.path, self.optional or other.optional, max(self.repeats, other.repeats, repeats), pages, self.chars + other.chars,
                    min(self.low, other.low), max(self.high, other.high), min(self.low_page, other.low_page), max(self.high_page, other.high_page))

    def is_template(self) -> bool:
        return self.pages >= 3 and self.low == self.high and self.low_page != self.high_page and not self.path.split("/")[-1].startswith("h1")


def text_hash(path: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def page_slots(page: str | None) -> list[Slot]:
    """The folded slots of one page."""
    found = blocks(page or "")
    longest = sorted({text for path, text in found if main_part(path) is not None}, key=lambda text: (-len(text), text))[:2] + ["", ""]
    signs = [text_hash("", text) for text in longest[:2]]
    out = []
    for path, text in found:
        h, sign = text_hash(path, text), signs[text == longest[0]]
        out.append(Slot(path, chars=len(text), low=h, high=h, low_page=sign, high_page=sign))
    return fold_repeats(out)


def fold_repeats(stream: list[Slot], longest: int = 4) -> list[Slot]:
    """Joins groups of up to ``longest`` slots that follow themselves into repeated groups."""
    for size in range(1, longest + 1):
        out: list[Slot] = []
        for slot in stream:
            out.append(slot)
            while len(out) >= 2 * size and all(out[-i].path == out[-i - size].path for i in range(1, size + 1)):
                again = out[-size:]
                del out[-size:]
                out[-size:] = [kept.join(x, True, size) for kept, x in zip(out[-size:], again)]
        stream = out
    return stream


def _common_lengths(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """For each prefix of a, the length of its longest common subsequence with every prefix of b."""
    row = np.zeros(len(b) + 1, np.int32)
    yield row
    for x in a:
        row = np.concatenate(([0], np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x))))).astype(np.int32)
        yield row


def common_places(a: np.ndarray, b: np.ndarray, table: int = 1 << 20) -> list[tuple[int, int]]:
    """Places of a longest common subsequence; above ``table`` cells the longer work is halved, so memory stays linear."""
    same = int(np.argmin(np.append(a[:min(len(a), len(b))] == b[:min(len(a), len(b))], False)))
    if same:
        return [(i, i) for i in range(same)] + [(i + same, j + same) for i, j in common_places(a[same:], b[same:], table)]
    if not len(a) or not len(b):
        return []
    if len(a) > 1 and len(a) * len(b) > table:
        half = len(a) // 2
        for before in _common_lengths(a[:half], b):
            pass
        for after in _common_lengths(a[half:][::-1], b[::-1]):
            pass
        cut = int(np.argmax(before + after[::-1]))
        return common_places(a[:half], b[:cut], table) + [(i + half, j + cut) for i, j in common_places(a[half:], b[cut:], table)]
    best = list(_common_lengths(a, b))
    out, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((i, j))
    return out[::-1]


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper that covers both; slots that only one of them has become optional."""
    codes: dict[str, int] = {}
    a, b = (np.array([codes.setdefault(s.path, len(codes)) for s in stream], np.int64) for stream in (wrapper, other))
    out, i, j = [], 0, 0
    for to_i, to_j in [*common_places(a, b), (len(a), len(b))]:
        out += [s._replace(optional=True) for s in wrapper[i:to_i] + other[j:to_j]]
        if to_i < len(a):
            out.append(wrapper[to_i].join(other[to_j]))
        i, j = to_i + 1, to_j + 1
    return fold_repeats(out)


def expression(wrapper: list[Slot]) -> str:
    """The wrapper as text: ``?`` marks optional, ``+`` repeated and ``=`` template slots."""
    return " ".join(f"{s.path}{'=' * s.is_template()}{'+' * bool(s.repeats)}{'?' * s.optional}" for s in wrapper)


def marks_articles(wrapper: list[Slot]) -> bool:
    """Whether ``article`` or ``main`` elements hold most of the varying text outside boilerplate."""
    chars = {True: 0, False: 0, None: 0}
    for slot in wrapper:
        if not slot.is_template():
            chars[main_part(slot.path)] += slot.chars
    return chars[True] > chars[False]


def _host(url: str = "url") -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


_SLOT_SCHEMA = pa.schema([("host", pa.string()), ("shape", pa.int64()), ("at", pa.int64()), ("path", pa.string()), ("optional", pa.bool_()),
                          *((name, pa.int64()) for name in Slot._fields[2:])])
_SLOT_COLUMNS = "host string, shape long, at long, path string, optional boolean, " + ", ".join(f"{name} long" for name in Slot._fields[2:])


def _slot_rows(streams: dict[tuple[str, int], list[Slot]]) -> pa.Table:
    rows = [(host, shape, at, *slot) for (host, shape), stream in streams.items() for at, slot in enumerate(stream)]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(_SLOT_SCHEMA), _SLOT_SCHEMA)], schema=_SLOT_SCHEMA)


def infer_wrappers(pages: DataFrame, portion: int = 64) -> DataFrame:
    """(host, wrapper, marks_articles, template) from all pages of (host, html); ``template`` has the hashes of template texts.

    Pages of equal structure are joined slot by slot before anything is
    aligned.  A host's structures are aligned ``portion`` at a time, then the
    portions' wrappers in turn, so no task aligns a large host alone.
    """

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 8 << 20):
                found: dict[tuple[str, int], list[Slot]] = {}
                for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    slots = page_slots(page)
                    key = host, text_hash("", "\n".join(f"{s.path} {s.repeats}" for s in slots))
                    found[key] = [a.join(b) for a, b in zip(found[key], slots)] if key in found else slots
                yield from _slot_rows(found).to_batches()

    def aligned(table: pa.Table) -> list[Slot]:
        shapes: dict[int, list[Slot]] = {}
        for row in table.sort_by([("shape", "ascending"), ("at", "ascending")]).to_pylist():
            shapes.setdefault(row["shape"], []).append(Slot(*(row[name] for name in Slot._fields)))
        wrapper, *others = shapes.values()
        for other in others:
            wrapper = align(wrapper, other)
        return wrapper

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        return _slot_rows({(key[0].as_py(), key[1].as_py()): aligned(table)})

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        wrapper = aligned(table)
        template = [s.low for s in wrapper if s.is_template()] if key[0].as_py() else []
        return pa.table({"host": [key[0].as_py()], "wrapper": [expression(wrapper)], "marks_articles": [marks_articles(wrapper)],
                         "template": pa.array([template], pa.list_(pa.int64()))})

    same = {"pages": F.sum, "chars": F.sum, "low": F.min, "high": F.max, "low_page": F.min, "high_page": F.max}
    slots = pages.select("host", "html").mapInArrow(streams, _SLOT_COLUMNS).groupBy("host", "shape", "at", "path", "optional", "repeats") \
        .agg(*(how(name).alias(name) for name, how in same.items()))
    slots = save(slots, "page-slots")
    most = slots.where("at = 0").groupBy("host").count().agg(F.max("count")).first()[0] or 0
    groups = 1
    while groups * portion < most:
        groups *= portion
    while groups > 1:
        slots = slots.groupBy("host", F.pmod("shape", F.lit(groups)).alias("portion")).applyInArrow(merge, _SLOT_COLUMNS)
        groups //= portion
    return slots.groupBy("host").applyInArrow(finish, "host string, wrapper string, marks_articles boolean, template array<long>")


def main_text(page: str | None, marked: bool, template: set[int]) -> str:
    """Text of a page whose host has this template and does or doesn't mark its articles."""
    own = [(main_part(path), text) for path, text in blocks(page or "") if main_part(path) is not None and text_hash(path, text) not in template]
    inside = [text for part, text in own if part] if marked else []
    return "\n\n".join(inside or [text for _, text in own])


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page of (page_id, url, host, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                columns = (part.column(name).to_pylist() for name in ("html", "marks_articles", "template"))
                texts = [main_text(page, bool(marked), set(template or ())) for page, marked, template in zip(*columns)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(wrappers.drop("wrapper"), "host", "left").select("page_id", "url", "html", "marks_articles", "template") \
        .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    ship_package(spark)
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html", _host().alias("host"))
    return extract_text(pages, save(infer_wrappers(pages), "wrappers"))
