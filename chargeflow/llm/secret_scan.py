"""Secret scanning with one automaton for all rules.

The rules' regular expressions become one nondeterministic automaton over
bytes, subset construction makes it deterministic, and minimisation shrinks it
to a transition array.  One pass over a text's bytes then finds where any rule
matches.  A reversed automaton of the rule finds the leftmost start of such a
match and a forward one its longest end; a rule may then drop the match by an
exact check of its captured part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """``group`` must have ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credential formats that name themselves by a fixed prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN ((RSA|EC|DSA|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("stripe", r"sk_live_[A-Za-z0-9]+", least=32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", least=40),
)

RULES = BASE_RULES + PREFIX_RULES


class _Syntax:
    """Reads the regular operators of a pattern into nested tuples.

    Known are literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and
    ``{m,n}``.  Sets of bytes are 256-bit integers.
    """

    def __init__(self, rule: Rule):
        self.text, self.at, self.fold = rule.pattern, 0, rule.ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def parse(self) -> tuple:
        branches = [self.sequence()]
        while self.peek() == "|":
            self.take()
            branches.append(self.sequence())
        return ("any", branches)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("repeat", part, *self.bounds())
            parts.append(part)
        return ("all", parts)

    def bounds(self) -> tuple[int, int | None]:
        sign = self.take()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        end = self.text.index("}", self.at)
        low, comma, high = self.text[self.at : end].partition(",")
        self.at = end + 1
        return int(low), (int(high) if high else None if comma else int(low))

    def atom(self) -> tuple:
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            inside = self.parse()
            self.take()
            return inside
        if c == "[":
            found = 0
            while self.peek() != "]":
                low = high = self.symbol()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.symbol()
                for b in range(low, high + 1):
                    found |= self.one(b)
            self.take()
            return ("bytes", found)
        self.at -= 1
        return ("bytes", self.one(self.symbol()))

    def symbol(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(c)

    def one(self, byte: int) -> int:
        letter = chr(byte)
        same = {letter.lower(), letter.upper()} if self.fold and letter.isascii() else {letter}
        return sum(1 << ord(x) for x in same)


class _Nfa:
    def __init__(self):
        self.steps: list[list[tuple[int, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, node: tuple, start: int, backwards: bool) -> int:
        """Append ``node`` behind ``start`` and return its end state."""
        kind = node[0]
        if kind == "bytes":
            end = self.state()
            self.steps[start].append((node[1], end))
            return end
        if kind == "all":
            for part in reversed(node[1]) if backwards else node[1]:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            end = self.state()
            for branch in node[1]:
                self.free[self.add(branch, start, backwards)].append(end)
            return end
        _, part, low, high = node
        for _ in range(low):
            start = self.add(part, start, backwards)
        loop = self.state()
        self.free[start].append(loop)
        if high is None:
            self.free[self.add(part, loop, backwards)].append(loop)
            return loop
        end = self.state()
        self.free[loop].append(end)
        for _ in range(high - low):
            loop = self.add(part, loop, backwards)
            self.free[loop].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


class Automaton:
    """Minimal deterministic automaton as one array: ``step[state + byte]``.

    States are multiples of 256.  Those from ``first_hit`` on accept, and
    ``hits`` names the rules they accept for.
    """

    def __init__(self, rules: tuple[Rule, ...], anywhere: bool, backwards: bool = False):
        nfa, ends = _Nfa(), {}
        begin = nfa.state()
        for k, rule in enumerate(rules):
            head = nfa.state()
            nfa.free[begin].append(head)
            ends[nfa.add(_Syntax(rule).parse(), head, backwards)] = k
        columns, members = self._byte_classes(nfa)
        # A search needs a match's first possible end only, and goes no further.
        over = {s for s in range(len(nfa.steps)) if anywhere and ends.keys() & nfa.closure([s])}
        start = nfa.closure([begin])
        number, rows, todo = {start: 0}, [], [start]
        for subset in todo:
            row = []
            going = [s for s in subset if s not in over]
            for byte in members:
                after = {end for s in going for allowed, end in nfa.steps[s] if allowed >> byte & 1}
                after = nfa.closure(after) | (start if anywhere else frozenset())
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            rows.append(row)
        hits = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in todo]
        self._minimise(np.array(rows), hits, columns)
        self.dead = None if anywhere else number.get(frozenset())
        if self.dead is not None:
            self.dead = int(self.renamed[self.dead]) * 256

    @staticmethod
    def _byte_classes(nfa: _Nfa) -> tuple[np.ndarray, list[int]]:
        """Bytes that every step treats alike share a column."""
        allowed = sorted({a for steps in nfa.steps for a, _ in steps})
        first: dict[tuple, int] = {}
        columns = np.array([first.setdefault(tuple(a >> b & 1 for a in allowed), len(first)) for b in range(256)])
        return columns, [int(np.argmax(columns == c)) for c in range(len(first))]

    def _minimise(self, rows: np.ndarray, hits: list[tuple], columns: np.ndarray) -> None:
        """Split states by what they accept and reach until nothing changes."""
        kinds = {h: k for k, h in enumerate(sorted(set(hits)))}  # () sorts first
        block = np.array([kinds[h] for h in hits])
        while True:
            _, finer = np.unique(np.column_stack([block, block[rows]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer
        block = finer  # ordered by accepted rules, so accepting states come last
        size = int(block.max()) + 1
        chosen = np.zeros(size, int)
        chosen[block] = np.arange(len(block))
        table = block[rows[chosen]][:, columns] * 256
        self.renamed = block
        self.start = int(block[0]) * 256
        self.hits = [hits[c] for c in chosen]
        self.first_hit = next((k for k, h in enumerate(self.hits) if h), size) * 256
        self.step = table.reshape(-1).tolist()

    def longest(self, data: bytes, start: int, stop: int, by: int = 1) -> int | None:
        """Furthest position at which a match from ``start`` can end."""
        state, best, step = self.start, None, self.step
        for at in range(start, stop, by):
            state = step[state + data[at]]
            if state >= self.first_hit:
                best = at + by
            elif state == self.dead:
                break
        return best


class SecretScanner:
    """Finds every rule's leftmost, longest, non-overlapping matches."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = Automaton(rules, anywhere=True)
        self.forward = [Automaton((r,), anywhere=False) for r in rules]
        self.backward = [Automaton((r,), anywhere=False, backwards=True) for r in rules]
        self.exact = [re.compile(r.pattern.encode(), re.I if r.ignore_case else 0) for r in rules]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(rule number, start byte, end byte) of each match that holds."""
        step, first_hit, hits = self.all.step, self.all.first_hit, self.all.hits
        done = [0] * len(self.rules)
        found = []
        state = self.all.start
        for at, byte in enumerate(data, 1):
            state = step[state + byte]
            if state >= first_hit:
                for rule in hits[state >> 8]:
                    if at > done[rule]:
                        self._complete(data, at, rule, done, found)
        return found

    def _complete(self, data, at, rule, done, found) -> None:
        begin = self.backward[rule].longest(data, at - 1, done[rule] - 1, -1)
        if begin is None:  # it would start inside the match before
            return
        start = begin + 1
        end = self.forward[rule].longest(data, start, len(data))
        done[rule] = end
        kept = self.exact[rule].fullmatch(data[start:end])
        if kept and len(kept[self.rules[rule].group]) >= self.rules[rule].least:
            found.append((rule, start, end))

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, end, rule number) in code points, by start, then rule order."""
        data = (text or "").encode()
        found = self.scan(data)
        if found and not text.isascii():
            places = sorted({x for _, start, end in found for x in (start, end)})
            points, before, count = {}, 0, 0
            for x in places:
                count += len(data[before:x].decode())
                points[x], before = count, x
            found = [(rule, points[start], points[end]) for rule, start, end in found]
        return sorted((start, end, rule) for rule, start, end in found)


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", spans: str = "secrets"
) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end) for each secret in ``text``.

    Positions are code points, the end is exclusive.  A null or empty text has an
    empty array; every row is kept as it is, repeated rows too.  A column
    already called ``spans`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != spans]
    span = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
    schema = T.StructType([*kept, T.StructField(spans, T.ArrayType(span))])
    arrow_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        for batch in batches:
            found = [
                [{"kind": rules[r].kind, "start": s, "end": e} for s, e, r in scanner.spans(value.as_py())]
                for value in batch.column(text)
            ]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, arrow_spans)], [*(f.name for f in kept), spans]
            )

    return docs.mapInArrow(scan, schema)
