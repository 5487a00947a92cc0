"""Token counts of a byte-level BPE vocabulary from a finite-state transducer.

The transducer reads a text one character at a time.  Each transition carries
how many tokens the text so far has more (or fewer) than before, so a count is
the sum along the path.  States are made when first reached.  They hold all that
the future can depend on: the kind of word piece being read and, for each place
at which a later token could still begin, the token before that place.

A whole text need not be read in one go: white space after a word starts afresh
whatever came before.  The stretches between such cuts count alike wherever they
stand, so those of frequent words are remembered, and long texts are cut into
chunks whose state maps are worked out on their own and then composed by a
prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_CHARS = 1 << 16
# Beyond these the transducer or the remembered stretches start anew, to bound memory.
MOST_STATES = 150_000
MOST_STRETCHES = 400_000
LONGEST_REMEMBERED = 256  # characters of a stretch

_SPACE, _LETTER, _NUMBER, _OTHER = "space", "letter", "number", "other"
_KINDS = ((_SPACE, regex.compile(r"\p{White_Space}")), (_LETTER, regex.compile(r"\p{L}")), (_NUMBER, regex.compile(r"\p{N}")))
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"[^{BLANKS}](?=[{BLANKS}])")
_STRETCH = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
_SHORT_ENDINGS = ("'s", "'t", "'m", "'d")
_LONG_ENDINGS = ("'re", "'ve", "'ll")


def _kind(char: str) -> str:
    return next((kind for kind, pattern in _KINDS if pattern.match(char)), _OTHER)


def byte_letters() -> dict[str, int]:
    """The printable letters by which vocabulary files write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordPieces:
    """BPE inside one word, a byte at a time.

    A sequence of tokens is what BPE gives exactly if BPE leaves each pair of
    neighbours as it is.  So the last token of a longer prefix follows from the
    last tokens of shorter ones.  A state is the longest suffix that begins some
    token, with (place, last token there, tokens since) for each open place.
    """

    EMPTY = (b"", ((0, True, 0),))

    def __init__(self, vocab: dict[str, int], merges: list):
        letters = byte_letters()
        written = {t: bytes(letters[c] for c in t) for t in vocab if all(c in letters for c in t)}
        self.ids = {b: vocab[t] for t, b in written.items()}
        self.ranks = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = (rank, vocab[left + right])
        # A token is its two parts merged; single bytes are whole.
        self.parts = {merged: pair for pair, (_, merged) in sorted(self.ranks.items(), key=lambda x: -x[1][0])}
        self.rank_of = {merged: self.ranks[pair][0] for merged, pair in self.parts.items()}
        longer: dict[bytes, list[int]] = {}
        for token, number in self.ids.items():
            for size in range(1, len(token)):
                longer.setdefault(token[:size], []).append(number)
        self.longer = longer
        self.stable = lru_cache(maxsize=1 << 17)(self._stable)
        self.role = lru_cache(maxsize=1 << 17)(self._role)

    def _stable(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two neighbours apart.

        They would join if some end part of ``left`` met some begin part of
        ``right`` while both stood alone and a merge of the two came first.
        """
        never = 1 << 60
        until_left = until_right = never  # the merges that consume the two parts
        while True:
            meeting = self.ranks.get((left, right))
            # Of two merges in one place and of one rank, the left one is done first.
            if meeting and meeting[0] < until_left and meeting[0] <= until_right:
                return False
            made_left, made_right = self.rank_of.get(left, -1), self.rank_of.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until_left, left = made_left, self.parts[left][1]
            else:
                until_right, right = made_right, self.parts[right][0]

    def _role(self, before, begun: bytes):
        """What ``before`` means for the tokens that go on from ``begun``.

        True if it allows all of them, None if none, else those it allows: so
        tokens that do the same are one state.  Where very many could follow,
        the token stands for itself.
        """
        following = self.longer.get(begun, ())
        if before is True:
            return True if following else None
        if isinstance(before, tuple):
            allowed = tuple(t for t in before if t in following)
        elif len(following) > 32:
            return before
        else:
            allowed = tuple(t for t in following if self.stable(before, t))
        return len(allowed) == len(following) or allowed if allowed else None

    def push(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Next state, and how many tokens the word has more than before."""
        suffix, places = state
        grown = suffix + bytes([byte])
        for place, before, since in places:
            token = self.ids.get(grown[place:])
            if token is None:
                continue
            if before is True or (token in before if isinstance(before, tuple) else self.stable(before, token)):
                more = 1 - since
                break
        going = []
        for place, before, since in places:
            role = self.role(before, grown[place:])
            if role is not None:
                going.append((place, role, since + more))
        going.append((len(grown), token, 0))
        cut = going[0][0]
        return (grown[cut:], tuple((place - cut, role, since) for place, role, since in going)), more

    def push_all(self, state: tuple, data: bytes) -> tuple[tuple, int]:
        total = 0
        for byte in data:
            state, more = self.push(state, byte)
            total += more
        return state, total


class _Remembered(dict):
    """Token counts of stretches that begin at a sure cut."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, stretch: str) -> int:
        if len(stretch) > LONGEST_REMEMBERED:
            return self.count(stretch)
        if len(self) >= MOST_STRETCHES:
            self.clear()
        self[stretch] = found = self.count(stretch)
        return found


class TokenTransducer:
    """Counts tokens of whole texts; words are divided as GPT-2 divides them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.pieces = WordPieces(model["vocab"], model["merges"])
        special = [t["content"] for t in spec.get("added_tokens", ())]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.stretches = _Remembered(self._read)
        self._clear()

    def _clear(self) -> None:
        self.numbers = {("start",): 0}
        self.states: list[tuple] = [("start",)]
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _number(self, state: tuple) -> int:
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return number

    def _word(self, text: str, kind: str) -> tuple[tuple, int]:
        inside, count = self.pieces.push_all(WordPieces.EMPTY, text.encode())
        return (kind, inside, text if text in ("'", "'r", "'v", "'l") else ""), count

    def _begin(self, char: str, kind: str) -> tuple[tuple, int]:
        """A word piece or a run of white space starts with ``char``."""
        state, count = self._word(char, kind)
        return ((_SPACE, state[1], char, -count), count) if kind == _SPACE else (state, count)

    def _after(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The next state, and the tokens that the text has more by ``char``."""
        kind = _kind(char)
        if state[0] == "start":
            return self._begin(char, kind)
        if state[0] == _SPACE:
            _, inside, last, back = state
            if kind == _SPACE:
                inside, more = self.pieces.push_all(inside, char.encode())
                return (_SPACE, inside, char, -more), more
            # The run gives up its last character: a blank joins the word.
            if last == " ":
                (_, inside, _), count = self._word(" " + char, kind)
                return (kind, inside, ""), back + count
            following, count = self._begin(char, kind)
            return following, back + self._word(last, _SPACE)[1] + count
        was, inside, mark = state
        if mark and "'" + mark[1:] + char in _SHORT_ENDINGS + _LONG_ENDINGS:
            whole = self._word(mark + char, kind)[1]
            apart = sum(self._word(x, kind)[1] for x in mark)
            return ("start",), whole - apart
        if kind == was:
            inside, more = self.pieces.push_all(inside, char.encode())
            return (kind, inside, ""), more
        following, count = self._begin(char, kind)
        if mark == "'" and char in "rvl":  # with one more letter it may be an ending
            following = (kind, following[1], mark + char)
        return following, count

    def _run(self, text: str) -> int:
        return sum(map(self.stretches.__getitem__, _STRETCH.findall(text)))

    def _read(self, text: str) -> int:
        total, steps, state = 0, self.steps, 0
        for char in text:
            found = steps[state].get(char)
            if found is None:
                if len(self.states) > MOST_STATES:
                    here = self.states[state]
                    self._clear()
                    steps, state = self.steps, self._number(here)
                following, more = self._after(self.states[state], char)
                found = steps[state][char] = (self._number(following), more)
            state, more = found
            total += more
        return total

    def _map(self, chunk: str) -> tuple:
        """A chunk's state map: (text before its first sure cut, tokens between
        the first and the last, text behind it), or its text if it has no cut."""
        first = _CUT.search(chunk)
        if first is None:
            return (chunk,)
        start = first.end()
        end = start
        for cut in _CUT.finditer(chunk, max(start, len(chunk) - 1024)):
            end = cut.end()
        return chunk[:start], self._run(chunk[start:end]), chunk[end:]

    def _compose(self, left: tuple, right: tuple) -> tuple:
        """The state map of two neighbouring chunks; associative."""
        if len(left) == 1:
            return (left[0] + right[0], *right[1:])
        if len(right) == 1:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self._run(left[2] + right[0]) + right[1], right[2]

    def _segment(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self._run(text)
        maps = [self._map(text[k : k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:  # neighbours in pairs, so that no text is copied more than log(chunks) times
            pairs = (maps[k : k + 2] for k in range(0, len(maps), 2))
            maps = [self._compose(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
        whole = maps[0]
        return self._run(whole[0]) + (whole[1] + self._run(whole[2]) if len(whole) > 1 else 0)

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; each special string in it is one token."""
        if not text:
            return 0
        if self.special is None:
            return self._segment(text)
        parts = self.special.split(text)
        return sum(map(self._segment, parts)) + len(parts) - 1


@lru_cache(maxsize=2)
def _transducer(path: str) -> TokenTransducer:
    return TokenTransducer(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Add ``tokens``, the number of tokens of each whole ``text``.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can
    open.  Null and empty texts have 0 tokens; every row is kept, repeated rows
    too.  A column already called ``tokens`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != tokens]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(vocabulary)
        for batch in batches:
            counts = pa.array([transducer.count(value.as_py()) for value in batch.column(text)], pa.int64())
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, counts], [*(f.name for f in kept), tokens])

    return docs.mapInArrow(count, T.StructType([*kept, T.StructField(tokens, T.LongType())]))
