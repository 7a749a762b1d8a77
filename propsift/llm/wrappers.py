"""Extract the main text of web pages with wrappers inferred per host.

A page is read as a stream of text slots, each named by the elements around it.
Slots that repeat form a repeated group.  Pages of one host are aligned one after
another with the host's wrapper, a regular expression over slots without unions:
what both have stays, a mismatch that repeats the slots before it makes them a
repeated group, and any other mismatch becomes an optional group.  Slots add up
their text on the way, so the finished wrapper tells which element holds a host's
articles even where a single page has more advert than article.  Aligned slots also
tell constant texts from varying ones: what stands in the same slot on most of a
host's pages, word for word, is a notice of the site and no part of any article.

Every task aligns its own pages first and sends one wrapper per host on, so a
host with a third of all pages moves no more rows than others.  In wrappers that
grow beyond ``MOST_SLOTS`` slots the rarest ones are folded into the elements
around them, so every text of a host still counts.

Menus, footers and the like are left out.  Forms, and elements whose class or id
only sounds like an advert or a sidebar, are left out unless they hold most of the
host's text: then they are the layout around the articles.  Defined results for odd rows: a null or empty page has an
empty text; pages without a host share one wrapper; repeated rows are extracted
alike; an empty table gives no rows.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.bytetext import in_slices
from propsift.llm.tables import read_table, stored
from propsift.llm.urls import host_and_path

MOST_SLOTS = 1_000
HOSTS_AT_ONCE = 2_000
LONGEST_GROUP = 4
#: Pages that have to agree before a text counts as constant.
LEAST_PAGES = 5

#: Comments, elements whose content is no text, and tags; what lies between is text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|textarea|select|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s=\"'<>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next block starts, closed or not.
LOOSE = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
SIDE_ELEMENTS = frozenset("nav footer aside button menu dialog head".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
#: Words in a class or id that mark an element as no part of the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_ELEMENTS = frozenset(["article", "main"])
#: Elements that no class or id puts beside the article.
NEVER_SIDE = MAIN_ELEMENTS | {"html", "body", "h1"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words that name a part of the article itself when inside it.
HEADING_WORDS = frozenset(["header", "masthead"])
#: Block of slots that stand for several rare ones.
FOLDED = "*"


def element_name(tag: str, attributes: str, inside_main: bool) -> tuple[str, bool]:
    """Name of an element in slot paths, and whether it may be beside the article.

    Names of elements that are beside it start with ``!``, of those that only seem so with ``~``.
    """
    named, side = "", tag in SIDE_ELEMENTS or (tag == "header" and not inside_main)
    seems = "." if tag == "form" else ""
    listed = SIDE_WORDS - HEADING_WORDS if inside_main else SIDE_WORDS
    for kind, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        kind = kind.lower()
        if kind == "hidden":
            side = True
        elif kind == "role":
            side |= value in SIDE_ROLES
        elif kind in ("class", "id"):
            words = re.split(r"[^a-z0-9]+", value)
            if tag not in NEVER_SIDE and not listed.isdisjoint(words):
                # Words with digits are often numbers of a single page or element.
                seems = "." + "-".join(w for w in words if w.isalpha())
            named = named or "." + re.sub(r"[0-9]+|[\s/]+", "-", value)
    if seems and not side:
        return "~" + tag + seems, True
    return ("!" if side else "") + tag + named, side


def is_text(slot: str, around: Collection[str] = ()) -> bool:
    """Whether a slot is no part of a menu, advert or the like; ``around`` has elements that only seem so."""
    path, block = slot.split(" ")
    marked = [n for n in path.split("/") if n[:1] in ("!", "~")]
    return all(n[0] == "~" and (block == "h1" or n in around) for n in marked)


def text_slots(page: str) -> list[tuple[str, str]]:
    """The page's texts in order, one per block: (path of elements, text)."""
    slots: list[tuple[str, str]] = []
    pieces: list[str] = []
    opened: list[tuple[str, str]] = []  # tag, name
    path, block, at = "", "", 0

    def finish() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            slots.append((f"{path} {block}", text))
        pieces.clear()

    for token in MARKUP.finditer(page):
        if token.start() > at:
            pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            if token[1]:
                finish()
            continue
        plain = tag in INLINE
        if token[2]:
            if any(tag == t for t, _ in opened):
                finish()
                while opened.pop()[0] != tag:
                    pass
                path = "/".join(n for _, n in opened)
            elif not plain:
                finish()
                block = ""
            continue
        name, side = element_name(tag, token[4], any(t in MAIN_ELEMENTS for t, _ in opened))
        if plain and not side:
            continue
        finish()
        if not plain and opened and opened[-1][0] in LOOSE:
            opened.pop()
            path = "/".join(n for _, n in opened)
        block = "" if plain else tag
        if tag not in VOID and not token[4].endswith("/") and (side or tag not in LOOSE):
            opened.append((tag, name))
            path, block = "/".join(n for _, n in opened), ""
    pieces.append(html.unescape(page[at:]))
    finish()
    return slots


def checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def of_article(slot: str) -> bool:
    """Whether a slot is a heading, or stands right inside an article element: constant or not, it stays."""
    path, block = slot.split(" ")
    return block in HEADINGS or path.split("/")[-1].split(".")[0] in MAIN_ELEMENTS


class Wrapper:
    """A union-free expression over text slots, with the text each one has held.

    ``slots`` has [path, repeated, pages, characters, constant] per slot; a slot that
    fewer than ``pages`` pages had is optional.  ``constant`` maps the checksums of the
    texts that all pages with the slot have there to their lengths.
    """

    def __init__(self, slots: list[list], pages: int):
        self.slots, self.pages = slots, pages

    @classmethod
    def of_page(cls, texts: list[tuple[str, str]]) -> Wrapper:
        slots: list[list] = []
        for path, text in texts:
            slots.append([path, False, 1, len(text), {checksum(text): len(text)}])
            fold_tail(slots)
        return cls(slots, 1)

    def align(self, other: Wrapper) -> None:
        """Generalise this wrapper so that it also fits the other's pages."""
        mine, theirs = [s[0] for s in self.slots], [s[0] for s in other.slots]
        self.pages += other.pages
        if mine == theirs:
            self.slots = [joined(a, b) for a, b in zip(self.slots, other.slots, strict=True)]
            return
        merged: list[list] = []
        for kind, a, b, c, d in SequenceMatcher(None, mine, theirs, autojunk=False).get_opcodes():
            if kind == "equal":
                merged += [joined(x, y) for x, y in zip(self.slots[a:b], other.slots[c:d], strict=True)]
                continue
            for part in (self.slots[a:b], other.slots[c:d]):
                tail = merged[len(merged) - len(part) :] if 0 < len(part) <= len(merged) else []
                if tail and [s[0] for s in tail] == [s[0] for s in part]:
                    for known, again in zip(tail, part, strict=True):
                        repeat(known, again)
                else:
                    merged += part
        if len(merged) > MOST_SLOTS:
            merged = folded(merged, self.pages)
        self.slots = merged

    def expression(self) -> str:
        """Readable form: ``path+`` repeats, ``path?`` is optional."""
        return " ; ".join(p + "+" * many + "?" * (pages < self.pages) for p, many, pages, *_ in self.slots)

    def notices(self) -> list[str]:
        """Slots, with the text's checksum, that read alike on most pages of the host.

        Where such texts outweigh the varying ones, the pages are copies of each
        other, and none counts as a notice.
        """
        texts = [s for s in self.slots if is_text(s[0])]
        fixed = [s for s in texts if s[4] and s[2] >= max(LEAST_PAGES, self.pages / 2) and not of_article(s[0])]
        if 2 * sum(s[2] * sum(s[4].values()) for s in fixed) > sum(s[3] for s in texts):
            return []
        return sorted({f"{s[0]} {text}" for s in fixed for text in s[4]})

    def around(self) -> list[str]:
        """Elements that seem to be beside the articles but hold most of the host's text.

        Where articles stand outside such an element, long comments could be most
        of the text too, so it has to hold nearly all.
        """
        held: dict[str, int] = {}
        encloses: set[str] = set()
        total, outside = 0, False
        for slot, _, _, characters, _ in self.slots:
            path, block = slot.split(" ")
            names = path.split("/")
            if any(n.startswith("!") for n in names):
                continue
            total += characters
            seeming = [i for i, n in enumerate(names) if n.startswith("~")]
            main = [i for i, n in enumerate(names) if n.split(".")[0] in MAIN_ELEMENTS]
            outside |= bool(main) and not seeming
            for name in {names[i] for i in seeming}:
                held[name] = held.get(name, 0) + characters
            encloses |= {names[i] for i in seeming if block == "h1" or (main and main[-1] > i)}
        return sorted(n for n, c in held.items() if c > (0.5 if n in encloses or not outside else 0.9) * total)

    def main_element(self) -> str:
        """Path of the element that holds the articles; empty for the whole page."""
        around, notices = self.around(), set(self.notices())
        texts = []
        for path, _, pages, characters, constant in self.slots:
            if is_text(path, around):
                noticed = sum(n for text, n in constant.items() if f"{path} {text}" in notices)
                texts.append((path.split(" ")[0].split("/"), characters - pages * noticed))
        chosen: list[str] = []
        while True:
            depth, inner = len(chosen), {}
            inside = [(p, n) for p, n in texts if p[:depth] == chosen]
            for p, n in inside:
                if len(p) > depth:
                    inner[p[depth]] = inner.get(p[depth], 0) + n
            total = sum(n for _, n in inside)
            name = max(inner, key=inner.get, default="")
            main = re.split(r"[.]", name)[0] in MAIN_ELEMENTS
            if not name or inner[name] < (0.5 if main else 0.9) * total:
                return "/".join(chosen)
            chosen.append(name)
            if main:
                return "/".join(chosen)


def joined(a: list, b: list) -> list:
    """The slot that two aligned ones become."""
    return [a[0], a[1] or b[1], a[2] + b[2], a[3] + b[3], {text: n for text, n in a[4].items() if text in b[4]}]


def repeat(known: list, again: list) -> None:
    """Take a slot that follows its like into the same repeated group."""
    known[1], known[3] = True, known[3] + again[3]


def folded(slots: list[list], pages: int) -> list[list]:
    """The most common slots; the others add up in the nearest element that holds one of these."""
    least = sorted((s[2] for s in slots), reverse=True)[MOST_SLOTS // 2]
    common = [s[2] > least and not s[0].endswith(FOLDED) for s in slots]
    if not any(common):
        common = [i < MOST_SLOTS // 2 and not s[0].endswith(FOLDED) for i, s in enumerate(slots)]
    kept = [s for s, c in zip(slots, common, strict=True) if c]
    known = {()}
    for path in {s[0].split(" ")[0] for s in kept}:
        names = path.split("/")
        known |= {tuple(names[:n]) for n in range(1, len(names) + 1)}
    rest: dict[str, list] = {}
    for (path, _), (_, _, own, characters, _) in ((s[0].split(" "), s) for s, c in zip(slots, common, strict=True) if not c):
        names = path.split("/")
        depth = next(n for n in range(len(names), -1, -1) if tuple(names[:n]) in known)
        # A text beside the article stays so.
        mark = next((n for n in names[depth:] if n[:1] in ("!", "~")), None)
        parent = "/".join(names[:depth] + ([mark] if mark else []))
        one = rest.setdefault(parent, [f"{parent} {FOLDED}", True, 0, 0, {}])
        one[2], one[3] = min(pages, one[2] + own), one[3] + characters
    return kept + [rest[p] for p in sorted(rest)]


def fold_tail(slots: list[list]) -> None:
    """Where the last slots repeat those before them, keep one repeated group."""
    for size in range(1, min(LONGEST_GROUP, len(slots) // 2) + 1):
        again, known = slots[-size:], slots[-2 * size : -size]
        if [s[0] for s in again] == [s[0] for s in known]:
            for old, new in zip(known, again, strict=True):
                repeat(old, new)
                old[4] |= new[4]
            del slots[-size:]
            return


WRAPPER = "host string, pages long, slots array<struct<path:string,repeated:boolean,pages:long,characters:long,constant:map<long,long>>>"
SLOT = pa.struct(
    [("path", pa.string()), ("repeated", pa.bool_()), ("pages", pa.int64()), ("characters", pa.int64()), ("constant", pa.map_(pa.int64(), pa.int64()))]
)


def wrapper_rows(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    names = SLOT.names
    slots = [[dict(zip(names, [*s[:4], list(s[4].items())], strict=True)) for s in w.slots] for w in wrappers.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(wrappers), pa.string()), pa.array([w.pages for w in wrappers.values()], pa.int64()), pa.array(slots, pa.list_(SLOT))],
        ["host", "pages", "slots"],
    )


def read_wrapper(row: dict) -> Wrapper:
    return Wrapper([[s["path"], s["repeated"], s["pages"], s["characters"], dict(s["constant"])] for s in row["slots"]], row["pages"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of ``pages`` (host, html): its slots and main element."""

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in in_slices(batches, "html", 8 << 20):
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                own = Wrapper.of_page(text_slots(page.as_py() or ""))
                known[host].align(own) if host in known else known.setdefault(host, own)
            if len(known) > HOSTS_AT_ONCE:
                yield wrapper_rows(known)
                known = {}
        yield wrapper_rows(known)

    def from_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, current = None, None
        for batch in batches:
            for row in batch.to_pylist():
                own = read_wrapper(row)
                if current is not None and row["host"] == host:
                    current.align(own)
                    continue
                if current is not None:
                    yield wrapper_rows({host: current})
                host, current = row["host"], own
        if current is not None:
            yield wrapper_rows({host: current})

    partial = pages.select("host", "html").mapInArrow(from_pages, WRAPPER)
    spread = partial.withColumn("lane", F.pmod(F.xxhash64("slots.path", "slots.characters"), F.lit(32))).repartition("host", "lane")
    halfway = spread.sortWithinPartitions("host", "lane").select("host", "pages", "slots").mapInArrow(from_wrappers, WRAPPER)
    return halfway.repartition("host").sortWithinPartitions("host", "pages", "slots.path", "slots.characters").mapInArrow(from_wrappers, WRAPPER)


def main_elements(wrappers: DataFrame) -> DataFrame:
    """host, main (path of the element with the articles), the expression, around and notices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [read_wrapper(r) for r in batch.to_pylist()]
            texts = [pa.array([f(w) for w in own], pa.string()) for f in (Wrapper.main_element, Wrapper.expression)]
            lists = [pa.array([f(w) for w in own], pa.list_(pa.string())) for f in (Wrapper.around, Wrapper.notices)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), *texts, *lists], ["host", "main", "expression", "around", "notices"])

    return wrappers.mapInArrow(run, "host string, main string, expression string, around array<string>, notices array<string>")


def article_text(page: str, main: str, around: Collection[str] = (), notices: Collection[str] = ()) -> str:
    """Texts of the page inside ``main`` and outside menus, adverts and the like."""
    own = [
        (slot.split(" ")[0], text)
        for slot, text in text_slots(page)
        if is_text(slot, around) and not (notices and f"{slot} {checksum(text)}" in notices)
    ]
    inside = [text for path, text in own if not main or path == main or path.startswith(main + "/")]
    return " ".join(inside or [text for _, text in own])


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url and text."""
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    found = stored(main_elements(infer_wrappers(pages)), "page-wrappers").select(
        F.col("host").alias("_host"), "main", "around", "notices"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "html", 8 << 20):
            rows = zip(batch.column("html"), *[batch.column(c).to_pylist() for c in ("main", "around", "notices")], strict=True)
            texts = [article_text(page.as_py() or "", main or "", around or (), notices or ()) for page, main, around, notices in rows]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    fitted = pages.join(found, F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "main", "around", "notices")
    return fitted.mapInArrow(run, f"page_id {kind}, url string, text string")


def article_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_articles(read_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
