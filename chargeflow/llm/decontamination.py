"""Benchmark questions in training documents, re-parameterised ones included.

Benchmark texts and documents are turned into templates: numbers, units and names
become typed placeholders, other words stay.  Windows of template words are
hash-joined, and the matches of one alignment are checked for consistent slots: a
value of the question must stand for one value of the document throughout.
Questions without a telling window, such as short ones and sums, are found as they
are written.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.text_hash import window_hashes

WINDOW = 8  # template words
LEAST_WORDS = 5  # that are no placeholders; a window with fewer says too little
LEAST_SHARE = 0.5  # of a question's windows
# Benchmark text that one pass over the documents compares; more takes more passes.
PASS_CHARS = 32_000_000
MOST_WORDS = 400_000  # remembered at once

# Scripts without spaces between words: each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_LETTER = rf"[^\W\d_{_UNSPACED}]"
_TOKEN = re.compile(rf"\d[\d.,:/]*|{_LETTER}+(?:['’]{_LETTER}+)?|[%$€£°{_UNSPACED}]")
# As written, signs of calculation count too.
_SIGNS = r"%$€£°+*/=<>^×÷−√∫∑\-"
_WRITTEN = re.compile(rf"\d+(?:[.,:/]\d+)*|{_LETTER}+|[{_SIGNS}{_UNSPACED}]")
_SENTENCE = re.compile(r"[.!?:\n]\W*\Z|\A\W*\Z")
UNITS = frozenset(
    "% $ € £ ° mm cm km kg mg ml kb mb gb tb mph kph kw kwh mile miles meter meters metre metres inch inches foot feet yard yards"
    " gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute"
    " minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees".split()
)

LEAK = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("share", T.DoubleType()),
            T.StructField("changed_slots", T.BooleanType()),
        ]
    )
)

_UNKNOWN, _NUMBER, _UNIT, _NAME, _FIRST_WORD = range(5)


@lru_cache(4096)
def _as_written(text: str) -> re.Pattern:
    """Finds a text's words, numbers and signs in their order, however they are
    spaced and punctuated.

    Fewer than ``LEAST_WORDS`` of them have to be a sentence or line of their own.
    """
    tokens = _WRITTEN.findall(text)
    between = rf"[^\w{_SIGNS}]*"
    whole = between.join(map(re.escape, tokens))
    if len(tokens) < LEAST_WORDS:
        return re.compile(rf"(?:\A|[.!?:;\n。！？：；])[^\w{_SIGNS}]*{whole}[^\w{_SIGNS}.!?;\n。！？；]*(?:\Z|[.!?;\n。！？；](?!\d))", re.I)
    before = rf"(?<!{_LETTER})(?<!\d)(?<!\d[.,:/])" if tokens[0][0].isalnum() else ""
    after = rf"(?!{_LETTER}|[.,:/]?\d)" if tokens[-1][-1].isalnum() else ""
    return re.compile(before + whole + after, re.I)


class Literals(dict):
    """Word numbers by written form, for questions that are found as written."""

    def __init__(self, items: list[tuple[int, str, list[str]]]):
        super().__init__()
        self.words = {w: k for k, w in enumerate(sorted({self._plain(w) for *_, written in items for w in written}), 1)}
        self.at: dict[int, dict[int, list]] = {}
        for number, text, written in items:
            width = min(WINDOW, len(written))
            start = np.fromiter(map(self.__getitem__, written[:width]), np.uint64, width)
            self.at.setdefault(width, {}).setdefault(int(window_hashes(start, width)[0]), []).append((number, text))
        self.known = {width: np.array(sorted(found), np.uint64) for width, found in self.at.items()}

    @staticmethod
    def _plain(written: str) -> str:
        return written.lower().rstrip(".,:/").replace("’", "'")

    def __missing__(self, written: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        self[written] = number = self.words.get(self._plain(written), 0)
        return number

    def found(self, text: str, written: list[str]) -> list[int]:
        """Numbers of the questions that ``text`` holds."""
        words = np.fromiter(map(self.__getitem__, written), np.uint64, len(written))
        other = np.concatenate([[0], np.cumsum(words == 0)])
        numbers = []
        for width, known in self.known.items():
            if len(words) < width:
                continue
            places = np.flatnonzero(other[width:] == other[:-width])
            if len(places):
                hits = np.intersect1d(window_hashes(words, width)[places], known)
                numbers += [n for value in hits.tolist() for n, asked in self.at[width][value] if _as_written(asked).search(text)]
        return numbers


class Templates(dict):
    """Template word numbers by written form, for the words of a benchmark."""

    def __init__(self, items: list[tuple[int, str]]):
        super().__init__()
        self.words, self.names = self._vocabulary(text for _, text in items)
        found = defaultdict(set)
        self.items: list[tuple[int, list[str]]] = []
        self.windows: Counter = Counter()
        for number, (item_id, text) in enumerate(items):
            written = _TOKEN.findall(text or "")
            self.items.append((item_id, written))
            for width, hashes, places in self._windows(self.template(written), {min(WINDOW, len(written))}):
                for value, place in zip(hashes.tolist(), places.tolist()):
                    found[width, value].add((number, place))
                    self.windows[number] += 1
        written_only = [(n, items[n][1], written) for n, (_, written) in enumerate(self.items) if written and not self.windows[n]]
        self.literals = Literals(written_only) if written_only else None
        self.at: dict[int, dict[int, list]] = {}
        for (width, value), places in found.items():
            self.at.setdefault(width, {})[value] = sorted(places)
        self.known = {width: np.array(sorted(places), np.uint64) for width, places in self.at.items()}

    @staticmethod
    def _vocabulary(texts) -> tuple[dict[str, int], set[str]]:
        """Words, and names: those with a capital inside sentences and never without."""
        plain, capital = set(), set()
        for text in texts:
            for token in _TOKEN.finditer(text or ""):
                word = token[0]
                if word[:1].isupper() and not _SENTENCE.search(text, max(0, token.start() - 8), token.start()):
                    capital.add(word.lower())
                elif word[:1].isalpha():
                    plain.add(word.lower())
        return {w: k for k, w in enumerate(sorted(plain), _FIRST_WORD)}, capital - plain

    def __missing__(self, written: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        low = written.lower()
        if written[0].isdigit():
            kind = _NUMBER
        elif low in UNITS:
            kind = _UNIT
        elif low in self.words:
            kind = self.words[low]
        else:
            kind = _NAME if written[0].isupper() or low in self.names else _UNKNOWN
        self[written] = kind
        return kind

    def template(self, written: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, written), np.uint64, len(written))

    @staticmethod
    def _windows(template: np.ndarray, widths) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(width, hashes, places) of the windows that say enough."""
        unknown = np.concatenate([[0], np.cumsum(template == _UNKNOWN)])
        words = np.concatenate([[0], np.cumsum(template >= _FIRST_WORD)])
        for width in widths:
            if width < LEAST_WORDS or len(template) < width:
                continue
            good = (unknown[width:] == unknown[:-width]) & (words[width:] - words[:-width] >= LEAST_WORDS)
            if good.any():
                places = np.flatnonzero(good)
                yield width, window_hashes(template, width)[places], places

    def leaks(self, text: str | None) -> list[dict]:
        """The questions that ``text`` holds, by item id."""
        written = _TOKEN.findall(text or "")
        matches = defaultdict(set)
        for width, hashes, places in self._windows(self.template(written), self.known):
            known = self.known[width]
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            for value, place in zip(hashes[hit].tolist(), places[hit].tolist()):
                for number, at in self.at[width][value]:
                    matches[number, place - at].add((at, width))
        share, changed = defaultdict(set), {}
        for (number, shift), windows in matches.items():
            slots = self._slots(number, shift, windows, written)
            if slots is not None:
                share[number] |= {at for at, _ in windows}
                changed[number] = changed.get(number, False) or slots
        shares = {n: len(at) / self.windows[n] for n, at in share.items() if len(at) >= LEAST_SHARE * self.windows[n]}
        if self.literals is not None:
            shares.update(dict.fromkeys(self.literals.found(text or "", written), 1.0))
        return [
            {"item_id": self.items[n][0], "share": part, "changed_slots": changed.get(n, False)} for n, part in sorted(shares.items())
        ]

    def _slots(self, number: int, shift: int, windows: set, written: list[str]) -> bool | None:
        """Whether any slot has another value than in the question; None if one
        value of the question stands for several."""
        question, values = self.items[number][1], {}
        for place in {at + k for at, width in windows for k in range(width)}:
            if self[question[place]] < _FIRST_WORD:
                asked, given = question[place].lower(), written[place + shift].lower()
                if values.setdefault(asked, given) != given:
                    return None
        return any(asked != given for asked, given in values.items())


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", leaks: str = "leaks") -> DataFrame:
    """Add ``leaks``: the benchmark items (item_id, text) that ``text`` holds.

    An item counts if at least half of its template windows are found with
    consistent slots; ``changed_slots`` tells that numbers, units or names differ.
    Items with no window of ``LEAST_WORDS`` plain words count where all their
    words, numbers and signs stand as written; the shortest only as a sentence or
    line of their own.  Null and empty texts hold none.  Every
    row is kept; a column already called ``leaks`` is replaced.

    The benchmark goes to every task in passes of at most ``PASS_CHARS``, so its
    size is bounded however large it is.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    passes = size // PASS_CHARS + 1
    docs = docs.drop(leaks).withColumn(leaks, F.array().cast(LEAK))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == k)
        docs = _mark(docs, sorted(map(tuple, part.collect()), key=repr), text, leaks)
    return docs


def _mark(docs: DataFrame, items: list[tuple], text: str, leaks: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kept = [f.name for f in docs.schema.fields if f.name != leaks]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("changed_slots", pa.bool_())]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(shared.value)
        for batch in batches:
            found = [old + templates.leaks(t.as_py()) for t, old in zip(batch.column(text), batch.column(leaks).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, kind)], [*kept, leaks])

    return docs.mapInArrow(mark, docs.schema)
