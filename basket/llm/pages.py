"""The main text of web pages, without what a site puts around it.

Pages of one host come from the same few layouts. Each host has one page of its
own as the wrapper; every other page's DOM tree is matched with it (simple tree
matching: an element matches one with the same tag, a block of text one with
the same tag and text, in page order, as many as possible). Blocks that stay
the same on most pages are the template, the slots that vary are content. Of
these, elements that say what they are (menus, adverts, comments, ...) go too,
by tag, role or class; that is all there is to go by for a host with few pages.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.llm.joining import join_results, written

#: A host's wrapper is one of its pages of up to so many bytes, else its smallest page.
WRAPPER_BYTES = 1 << 16
#: A block is template if so many pages were compared and this share of them has it. Pages that
#: share this much of their text with the wrapper are copies of it and say nothing about the layout.
LEAST_PAGES, TEMPLATE_SHARE, COPY_SHARE = 4, 0.8, 0.9
#: Elements nested deeper than this belong to their ancestor at that depth; no text is lost.
MOST_DEPTH = 200

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var html head body img wbr link meta base source track area col embed param".split()
)
#: Never part of the main text, whatever they hold.
_SILENT = frozenset(
    "script style title template noscript svg math iframe object canvas audio video select option textarea button input "
    "datalist nav footer aside menu dialog".split()
)
_NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Words in class and id that tell what an element is for.
_NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense adsbygoogle sponsor sponsored promo promotion banner nav navbar navigation "
    "topbar menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notification popup modal overlay "
    "comment comments disqus respond share sharing social related recommended newsletter subscribe subscription signup login "
    "search pagination pager widget copyright".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Open elements that end where one of these begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}


class Node:
    """An element with children, or a block of text; `noise` is 2 for what is never main text, 1 for what looks like it isn't."""

    __slots__ = ("tag", "noise", "text", "linked", "children", "label")

    def __init__(self, tag: str, noise: int = 0, text: str = "", linked: int = 0):
        self.tag, self.noise, self.text, self.linked = tag, noise, text, linked
        self.children: list[Node] = []
        self.label = 0


class _TreeBuilder(HTMLParser):
    """Elements that make blocks, and the text between their borders, from markup of any quality."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open = [self.root]
        self.parts: list[str] = []
        self.linked = self.in_link = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            self.open[-1].children.append(Node("", 0, text, self.linked))
        self.parts.clear()
        self.linked = 0

    def end_element(self) -> None:
        self.end_block()
        node = self.open.pop()
        if len(node.children) == 1 and node.children[0].text:  # an element around one block is that block
            only = node.children[0]
            node.text, node.linked, node.children = only.text, only.linked, []
            node.noise = max(node.noise, only.noise)
        if not node.text and not node.children:
            self.open[-1].children.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.in_link += tag == "a"
        elif tag == "br":
            self.parts.append(" ")
        elif tag in ("hr", "input"):
            self.end_block()
        else:
            self.end_block()
            ending = _ENDS.get(tag, ())
            while len(self.open) > 1 and (self.open[-1].tag == "p" or self.open[-1].tag in ending):
                self.end_element()
            if len(self.open) < MOST_DEPTH:
                node = Node(tag, _noise(tag, attrs))
                self.open[-1].children.append(node)
                self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
        elif any(node.tag == tag for node in self.open[1:]):
            while self.open[-1].tag != tag:
                self.end_element()
            self.end_element()
        else:
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data.strip())


def _noise(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    if tag in _SILENT:
        return 2
    given = dict(attrs)
    if "hidden" in given or given.get("aria-hidden") == "true" or (given.get("role") or "").lower() in _NOISE_ROLES:
        return 2
    names = {w.lower() for w in _WORDS.findall(f"{given.get('class') or ''} {given.get('id') or ''}")}
    return int(tag == "form" or not names.isdisjoint(_NOISE_NAMES))


def parse(html: str) -> Node:
    """The tree of a page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    while len(builder.open) > 1:
        builder.end_element()
    builder.end_block()
    return builder.root


def _find(node: Node, tag: str, most_noise: int) -> Iterator[Node]:
    """Outermost elements of a tag, inside ancestors of up to `most_noise`."""
    for child in node.children:
        if child.tag == tag and not child.noise:
            yield child
        elif child.noise <= most_noise:
            yield from _find(child, tag, most_noise)


def _without_noise(nodes: Iterable[Node], whole_page: bool, forms: bool = False) -> list[Node]:
    kept = []
    for node in nodes:
        if node.noise and not (forms and node.tag == "form"):
            continue
        if whole_page and (node.tag == "header" or 2 * node.linked > len(node.text) > 0):
            continue
        if node.children:
            inner = Node(node.tag)
            inner.children = _without_noise(node.children, whole_page, forms)
            node = inner
        if node.text or node.children:
            kept.append(node)
    return kept


def main_part(html: str | None) -> list[Node]:
    """What can hold main text: articles, else <main>, else the page without its headers and lists of links.

    An article counts even inside an element whose name suggests something else,
    if there is no other; a form only if it holds the whole page.
    """
    root = parse(html or "")
    for most_noise in (0, 1):
        for tag in ("article", "main"):
            found = list(_find(root, tag, most_noise))
            if found:
                return _without_noise(found, False)
    return _without_noise(root.children, True) or _without_noise(root.children, True, forms=True)


def blocks_of(nodes: Iterable[Node]) -> Iterator[Node]:
    """Blocks of text in page order."""
    for node in nodes:
        if node.text:
            yield node
        else:
            yield from blocks_of(node.children)


def _label(node: Node) -> int:
    return int.from_bytes(hashlib.blake2b(f"{node.tag}\0{node.text}".encode(), digest_size=8).digest(), "big", signed=True)


def _set_labels(nodes: Iterable[Node]) -> None:
    for node in nodes:
        node.label = _label(node)
        _set_labels(node.children)


def outline(html: str) -> list[int]:
    """A page as a wrapper: depth and label of each node in page order."""
    flat: list[int] = []

    def add(nodes: list[Node], depth: int) -> None:
        for node in nodes:
            flat.extend((depth, _label(node)))
            add(node.children, depth + 1)

    add(main_part(html), 0)
    return flat


def _wrapper(flat: Sequence[int]) -> list[tuple[int, int, list]]:
    """(slot, label, children) of the top nodes; a slot is the node's place in the outline."""
    top: list = []
    levels = [top]
    for slot, (depth, label) in enumerate(zip(flat[::2], flat[1::2], strict=True)):
        node = (slot, label, [])
        del levels[depth + 1 :]
        levels[depth].append(node)
        levels.append(node[2])
    return top


class _Part:
    """A node of a page or wrapper with those below it that can match. Parts of one `kind` match alike."""

    __slots__ = ("item", "label", "below", "kind", "size")

    def __init__(self, item: Node | int, label: int, below: list[_Part], kinds: dict[tuple[int, ...], int]):
        self.item, self.label, self.below = item, label, below
        self.kind = kinds.setdefault((label, *[b.kind for b in below]), len(kinds))
        self.size = 1 + sum([b.size for b in below])


def _labels(siblings: list[tuple], found: set[int]) -> set[int]:
    for _, label, below in siblings:
        found.add(label)
        _labels(below, found)
    return found


def _parts(siblings: list[tuple], shared: set[int], kinds: dict[tuple[int, ...], int]) -> list[_Part]:
    return [_Part(item, label, _parts(below, shared, kinds), kinds) for item, label, below in siblings if label in shared]


def _labelled(nodes: list[Node]) -> list[tuple[Node, int, list]]:
    return [(node, node.label, _labelled(node.children)) for node in nodes]


#: Rows of a table of best matchings are kept up to so many cells, and the others worked out again when they are needed.
#: Tables of more columns than WIDE are worked out with numpy.
KEPT_CELLS, WIDE = 1 << 20, 64


def best_pairs(rows: Sequence[tuple[Sequence[int], Sequence[int]]], width: int) -> tuple[int, list[tuple[int, int]]]:
    """The pairs (row, column) that bring most in all and don't cross, from the columns of each row and what each pair brings."""

    def after(best: Sequence[int], row: tuple[Sequence[int], Sequence[int]]) -> Sequence[int]:
        columns, gains = row
        if width > WIDE:
            better = best.copy()
            better[columns + 1] = np.maximum(best[columns + 1], best[columns] + gains)
            return np.maximum.accumulate(better)
        better = list(best)
        for column, gain in zip(columns, gains, strict=True):
            better[column + 1] = max(better[column + 1], best[column] + gain)
        return list(accumulate(better, max))

    if width > WIDE:
        rows = [(np.asarray(columns, np.int64), np.asarray(gains, np.int64)) for columns, gains in rows]
    step = max(math.isqrt(len(rows)), KEPT_CELLS // (width + 1), 1)
    starts, bests = [], [np.zeros(width + 1, np.int64) if width > WIDE else [0] * (width + 1)]
    for row in rows:
        if len(bests) > step:
            starts.append(bests[0])
            bests = bests[-1:]
        bests.append(after(bests[-1], row))
    most = int(bests[-1][-1])
    pairs = []
    i, j = len(rows), width
    while True:
        for best, before in zip(bests[:0:-1], bests[-2::-1], strict=True):
            i -= 1
            if best[j] > before[j]:
                j = bisect_left(best, best[j]) - 1
                pairs.append((i, j))
        if not starts:
            return most, pairs[::-1]
        bests = [starts.pop()]
        for row in rows[i - step : i]:
            bests.append(after(bests[-1], row))


def match_trees(nodes: list[Node], wrapper: list[tuple[int, int, list]]) -> tuple[int, list[tuple[Node, int]]]:
    """Simple tree matching of two lists of siblings: how many nodes match, and the blocks of text among them with their slots."""
    labelled = _labelled(nodes)
    shared = _labels(labelled, set()) & _labels(wrapper, set())
    kinds: dict[tuple[int, ...], int] = {}
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def below(one: _Part, other: _Part) -> tuple[int, list[tuple[int, int]]]:
        """How many nodes match below two that do, and which of their children."""
        if not one.below or not other.below:
            return 0, []
        key = one.kind, other.kind
        if key not in known:
            known[key] = align(one.below, other.below)
        return known[key]

    def align(ours: list[_Part], theirs: list[_Part]) -> tuple[int, list[tuple[int, int]]]:
        same = 0  # what begins alike matches as a whole
        while same < min(len(ours), len(theirs)) and ours[same].kind == theirs[same].kind:
            same += 1
        places: dict[int, list[int]] = {}
        for j, part in enumerate(theirs[same:]):
            places.setdefault(part.label, []).append(j)
        gains = {}
        for part in ours[same:]:
            if part.kind not in gains:
                columns = places.get(part.label, [])
                gains[part.kind] = columns, [1 + below(part, theirs[same + j])[0] for j in columns]
        most, pairs = best_pairs([gains[part.kind] for part in ours[same:]], len(theirs) - same) if gains and places else (0, [])
        return most + sum([p.size for p in ours[:same]]), [*((i, i) for i in range(same)), *((same + i, same + j) for i, j in pairs)]

    matched: list[tuple[Node, int]] = []

    def collect(ours: list[_Part], theirs: list[_Part], pairs: list[tuple[int, int]]) -> None:
        for i, j in pairs:
            if ours[i].item.text:
                matched.append((ours[i].item, theirs[j].item))
            else:
                collect(ours[i].below, theirs[j].below, below(ours[i], theirs[j])[1])

    ours, theirs = _parts(labelled, shared, kinds), _parts(wrapper, shared, kinds)
    most, pairs = align(ours, theirs)
    collect(ours, theirs, pairs)
    return most, matched


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outlines = pa.array([outline(h) for h in batch.column("html").to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("host"), outlines], ["host", "wrapper"])


def _match_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page, the wrapper's slot of each (-1: none), and whether the page tells template from content."""
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            texts, slots, votes = [], [], []
            for html, wrapper in zip(batch.column("html"), batch.column("wrapper"), strict=True):
                html, flat = html.as_py(), wrapper.as_py()
                nodes = main_part(html)
                blocks = list(blocks_of(nodes))
                matched: dict[int, int] = {}
                if flat:
                    _set_labels(nodes)
                    matched = {id(node): slot for node, slot in match_trees(nodes, _wrapper(flat))[1]}
                same = sum(len(b.text) for b in blocks if id(b) in matched)
                texts.append([b.text for b in blocks])
                slots.append([matched.get(id(b), -1) for b in blocks])
                votes.append(bool(flat) and same < COPY_SHARE * sum(len(b.text) for b in blocks))
            found = [pa.array(texts, pa.list_(pa.string())), pa.array(slots, pa.list_(pa.int32())), pa.array(votes)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), *found], ["page_id", "url", "host", "blocks", "slots", "votes"])


def _wrappers(pages: DataFrame) -> DataFrame:
    """One page of each host, the same in every run, as an outline."""
    size = F.greatest(F.octet_length("html"), F.lit(WRAPPER_BYTES))
    usable = pages.where("host IS NOT NULL AND octet_length(html) > 0").select("host", "html", size.alias("size"), F.xxhash64("html").alias("mark"))
    first = usable.groupBy("host").agg(F.min(F.struct("size", "mark")).alias("first"))
    marks = written(first.select("host", "first.size", "first.mark"), "wrapper-marks")
    chosen = join_results(usable, marks, ["host", "size", "mark"], "left_semi").select("host", "html")
    outlines = chosen.mapInArrow(_outline_pages, "host string, wrapper array<long>").where("size(wrapper) > 0")
    # Copies of the chosen page have the same outline.
    return written(outlines.groupBy("host").agg(F.first("wrapper").alias("wrapper")), "wrappers")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by an empty line. A page without html or text has an
    empty one. Pages without a host in their url are read without a wrapper.
    Repeated rows and missing ids do no harm; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    named = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    with_wrapper = join_results(named, _wrappers(named), ["host"], "left")
    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, blocks array<string>, slots array<int>, votes boolean"
    matched = written(with_wrapper.mapInArrow(_match_pages, schema), "page-blocks")
    compared = matched.where("votes").groupBy("host").agg(F.count("*").alias("pages"))
    seen = matched.where("votes").select("host", F.explode("slots").alias("slot")).where("slot >= 0").groupBy("host", "slot").agg(F.count("*").alias("n"))
    constant = seen.join(compared, "host").where((F.col("pages") >= LEAST_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages")))
    template = written(constant.groupBy("host").agg(F.collect_list("slot").alias("template")), "templates")
    known = join_results(matched, template, ["host"], "left")
    content = F.filter(F.arrays_zip("blocks", "slots"), lambda b: ~F.coalesce(F.array_contains("template", b["slots"]), F.lit(False)))
    text = F.array_join(F.transform(content, lambda b: b["blocks"]), "\n\n")
    return known.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
