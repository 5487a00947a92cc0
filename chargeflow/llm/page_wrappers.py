"""Main text of web pages by wrappers learnt from each host's own pages.

Pages of a host that mark their article by the same kind of element are one
layout, and each layout has its own wrapper.

A page is a stream of text slots, each named by the elements around it.  The
streams of one layout are aligned one after another into a regular expression
without unions: a slot that some pages lack becomes optional, a run that recurs
becomes a repeated group.  The wrapper's slots outside menus, notices and the like
hold the article.

Where no element marks the article, texts tell it from the template: pages are matched
to their wrapper, and a text that most of them have in the same place is template.
Inside an element that marks the article, everything is content.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.tables import stored, unused

LONGEST_GROUP = 6  # slots in a repeated group
TEMPLATE_SHARE = 0.5  # of the pages with a place; a text on more of them is template
LEAST_PAGES = 3  # with a place, to tell template from content
MERGERS = 16  # tasks that align one host's wrappers before the last one

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_MARK = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements that stand inside a line of text, and those without an end tag.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr br img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening element of the key ends an open one of the value.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_KEEPS_PARAGRAPH = _INLINE | _VOID - {"hr"}

# Elements, and words in class, id or role, around text that is not the article.
_NOISE_TAGS = frozenset("head nav footer aside form button select iframe dialog menu option fieldset object".split())
_NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related reply replies"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_STEPS = (frozenset(["article"]), frozenset(["main"]), frozenset("content entry post story text".split()))
NO_MARK = len(_ARTICLE_STEPS)  # the layout of pages without such an element


def slots(page: str | None) -> Iterator[tuple[str, str]]:
    """(path, text) of every block of text, in page order.

    References are decoded and white space becomes single spaces; blocks without
    text are left out.
    """
    stack: list[tuple[str, str]] = []
    parts: list[str] = []

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join(label for _, label in stack), text

    for token in _TOKEN.finditer(page or ""):
        if token["text"]:
            parts.append(token["text"])
            continue
        if not token["name"]:
            continue
        name = token["name"].lower()
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from block()
        if token["end"]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if at is not None:
                del stack[at:]
            continue
        if stack and (stack[-1][0] in _ENDS.get(name, ()) or stack[-1][0] == "p" and name not in _KEEPS_PARAGRAPH):
            stack.pop()
        if name not in _VOID:
            stack.append((name, _label(name, token["attrs"])))
    yield from block()


def _label(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role."""
    if "=" not in attributes:
        return name
    words = {w for found in _MARK.findall(attributes) for w in _WORD.findall("".join(found).lower())}
    return ".".join([name, *sorted(words)])


def fold(stream: list[str]) -> list[tuple[str, ...]]:
    """Write runs that recur at once as one repeated group.

    Every item is a group: of one slot, or of the slots that recur together.
    """
    return _fold(stream)[0]


def _fold(stream: list[str]) -> tuple[list[tuple[str, ...]], list[int]]:
    """The groups, and how many slots of the stream each one stands for."""
    groups, lengths = [(slot,) for slot in stream], [1] * len(stream)
    for size in range(1, LONGEST_GROUP + 1):
        folded: list[tuple[str, ...]] = []
        counts: list[int] = []
        k = 0
        while k < len(groups):
            run = groups[k : k + size]
            after = k + size
            while len(run) == size and groups[after : after + size] == run:
                after += size
            if after > k + size:
                folded.append(tuple(slot for group in run for slot in group))
                counts.append(sum(lengths[k:after]))
                k = after
            else:
                folded.append(groups[k])
                counts.append(lengths[k])
                k += 1
        groups, lengths = folded, counts
    return groups, lengths


def align(left: list, right: list) -> list:
    """Merge two wrappers: lists of [group, optional].

    Groups that both have keep their place; any other becomes optional, and
    neighbouring optional groups of the same slots are one.
    """
    merged = []
    matcher = SequenceMatcher(None, [tuple(x[0]) for x in left], [tuple(x[0]) for x in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1] or y[1]] for x, y in zip(left[a:b], right[c:d])]
        else:
            merged += [[x[0], True] for x in left[a:b] + right[c:d]]
    kept = []
    for group, optional in merged:
        if not (kept and optional and kept[-1][1] and set(group) <= set(kept[-1][0])):
            kept.append([list(group), optional])
    return kept


def matched(blocks: list[tuple[str, str]], wrapper: list[frozenset[str]]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """The blocks of a page by their place in the wrapper (-1: none).

    Each group of the page is matched to the next one of the wrapper that has its slots.
    """
    groups, lengths = _fold([path for path, _ in blocks])
    start, place = 0, 0
    for group, length in zip(groups, lengths):
        own, start = blocks[start : start + length], start + length
        order = (*range(place, len(wrapper)), *range(place))
        found = next((k for k in order if wrapper[k].issuperset(group)), -1)
        place = max(found, 0)
        yield found, own


def _text_key(place: int, path: str, text: str) -> int:
    digest = blake2b(f"{place}\n{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def read_article(blocks: list[tuple[str, str]], article: frozenset[str], wrapper: list[frozenset[str]], template: frozenset[int]) -> list[str]:
    """The texts of a page in slots of the article, less those of the template.

    A page of which nothing would stay is a copy of others, and its texts are no template.
    """
    whole = [text for path, text in blocks if path in article]
    if not template:
        return whole
    return [
        text
        for place, own in matched(blocks, wrapper)
        for path, text in own
        if path in article and _text_key(place, path, text) not in template
    ] or whole


def article_slots(wrapper: list) -> list[str]:
    """The wrapper's slots that can hold the article.

    Slots in menus, notices, forms and the like are out.  Of the rest, those in
    an article element count if there are any, else those in a main element,
    else those in an element marked as content, else all.
    """
    paths = list(dict.fromkeys(slot for group, *_ in wrapper for slot in group))
    kind = layout(paths)
    return [path for path in paths if (marks := _marks(path)) is not None and (kind == NO_MARK or kind in marks)]


def layout(paths: Iterable[str]) -> int:
    """Which kind of element marks the article of a page with these slots."""
    return min((kind for path in paths for kind in _marks(path) or ()), default=NO_MARK)


@lru_cache(1 << 16)
def _marks(path: str) -> frozenset[int] | None:
    """Kinds of article elements around a slot; None in menus, notices and the like."""
    steps = [set(step.split(".")) for step in path.split("/")]
    if _noise(steps):
        return None
    return frozenset(kind for kind, names in enumerate(_ARTICLE_STEPS) if any(names & step for step in steps))


def _noise(steps: list[set[str]]) -> bool:
    inside = False  # an article may have a header of its own
    for step in steps:
        inside = inside or bool(step & {"article", "main"})
        if step & _NOISE_TAGS or (step & _NOISE_WORDS and not step & {"article", "body"}) or ("header" in step and not inside):
            return True
    return False


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, layout, wrapper) from pages (host, html): each wrapper as JSON.

    Tasks align their own pages first, equal wrappers count once, and the rest of a
    host is aligned in two steps, so no task gets more than a share of it.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[tuple[str, int], list] = {}
        known = set()
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream = [path for path, _ in slots(page.as_py())]
                shape = (host, layout(stream), tuple(fold(stream)))
                if shape not in known:
                    known.add(shape)
                    own = [[group, False] for group in shape[2]]
                    wrappers[shape[:2]] = align(wrappers.get(shape[:2], own), own)
            if len(known) > 1 << 16:
                known.clear()
        hosts, layouts = zip(*wrappers) if wrappers else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(layouts, pa.int32()), pa.array(map(json.dumps, wrappers.values()), pa.string())],
            ["host", "layout", "wrapper"],
        )

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(align, map(json.loads, sorted(rows["wrapper"], key=lambda w: (-len(w), w))))
        return rows[:1].assign(wrapper=json.dumps(merged))

    kinds = "host string, layout int, wrapper string"
    partial = pages.mapInArrow(within, kinds).distinct()
    some = partial.groupBy("host", "layout", F.pmod(F.xxhash64("wrapper"), F.lit(MERGERS))).applyInPandas(lambda _, rows: together(rows), kinds)
    return some.groupBy("host", "layout").applyInPandas(together, kinds)


def learn_templates(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(host, template): keys of the template texts of pages on which no element marks the article.

    ``pages`` are (host, html), ``wrappers`` (host, wrapper) of the layout without a
    mark.  Copies of a page count once.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, wrapper in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("wrapper")):
                blocks = list(slots(page.as_py()))
                if layout(path for path, _ in blocks) == NO_MARK:
                    found = {(place, _text_key(place, *block)) for place, own in matched(blocks, _groups(wrapper.as_py())) for block in own}
                    rows.append((host, [{"place": place, "text": text} for place, text in sorted(found)]))
            hosts, found = zip(*rows) if rows else ((), ())
            kind = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(found, kind)], ["host", "found"])

    found = pages.join(wrappers, "host").select("host", "html", "wrapper").mapInArrow(texts, "host string, found array<struct<place: int, text: bigint>>")
    found = found.distinct()
    having = found.select("host", F.explode(F.array_distinct("found.place")).alias("place")).groupBy("host", "place").agg(F.count("*").alias("pages"))
    counts = found.select("host", F.inline("found")).groupBy("host", "place", "text").agg(F.count("*").alias("n"))
    fixed = counts.join(having, ["host", "place"]).where((F.col("pages") >= LEAST_PAGES) & (F.col("n") > TEMPLATE_SHARE * F.col("pages")))
    return fixed.groupBy("host").agg(F.collect_set("text").alias("template"))  # few: each is on most pages


@lru_cache(1 << 10)
def _groups(wrapper: str) -> list[frozenset[str]]:
    return [frozenset(group) for group, _ in json.loads(wrapper)]


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the article of each whole page, one line per block.

    Pages without a host (null or odd addresses) are read like those of one host.  A null or
    empty page, and one without an article, has an empty text.  Every row is
    kept, repeated rows too; a column already called ``text`` is replaced.
    """
    kept = [f for f in pages.schema.fields if f.name != text]
    names = [f.name for f in kept]
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select(host.alias("host"), F.col(page).alias("html"))
    learnt = stored(learn_wrappers(hosted), "wrappers")
    unmarked = learnt.where(F.col("layout") == NO_MARK).select("host", "wrapper")
    own = learnt.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("layout", "wrapper"))).alias("wrappers"))
    if not unmarked.isEmpty():
        own = own.join(learn_templates(hosted, unmarked), "host", "left")
    else:
        own = own.withColumn("template", F.lit(None).cast("array<bigint>"))
    # Stored, so that Spark knows their size: small wrappers go to the pages, not the pages to them.
    own = stored(own, "host-wrappers")
    host_name, wrappers_name = unused(pages, "host"), unused(pages, "wrappers")
    own = own.select(F.col("host").alias(host_name), F.struct("wrappers", "template").alias(wrappers_name))
    joined = pages.select(*(F.col(f"`{n}`") for n in names), host.alias(host_name)).join(own, host_name, "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[int, tuple]] = {}
        for batch in batches:
            texts = []
            for name, learnt, source in zip(batch.column(host_name).to_pylist(), batch.column(wrappers_name), batch.column(page)):
                if name not in known:
                    row = learnt.as_py()
                    known[name] = {
                        kind: (frozenset(article_slots(json.loads(w))), _groups(w), frozenset(row["template"] or () if kind == NO_MARK else ()))
                        for kind, w in row["wrappers"]
                    }
                blocks = list(slots(source.as_py()))
                texts.append("\n".join(read_article(blocks, *known[name][layout(path for path, _ in blocks)])))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, text])

    return joined.mapInArrow(read, T.StructType([*kept, T.StructField(text, T.StringType())]))
