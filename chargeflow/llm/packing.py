"""Packing of tokenised documents into windows of equal length.

A document longer than a window gives whole windows and a rest.  The rests are
combined by minimum bin slack: for each window the longest rest left is set, and
subset sums over the other lengths, kept as the bits of one integer, tell which
multiset of them comes closest to filling it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from chargeflow.llm.token_counts import BLANKS, byte_letters

WINDOW = 4096
# Rests are packed whenever so many wait; the fullest possible windows leave and
# a reserve stays to be combined with later ones.
MOST_WAITING = 20_000
RESERVE = 2_000
MOST_WORDS = 400_000  # remembered at once
# In words of these letters the vocabulary's own division is this simple one.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_LETTERS = {byte: letter for letter, byte in byte_letters().items()}
_WORD = re.compile(f"[^{BLANKS}]+")

PIECE = (
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
)


def fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room``.

    ``counts`` has how many there are.  Bit n of ``reach[k]`` is set if the first
    k lengths can sum to n; the counts follow by stepping back through them.
    """
    mask = (1 << room + 1) - 1
    reach, used = [1], []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        bits = reach[-1]
        for _ in range(min(counts[length], room // length)):
            bits |= bits << length & mask
        reach.append(bits)
        used.append(length)
        if bits >> room:
            break
    total, taken = reach[-1].bit_length() - 1, {}
    for before, length in zip(reversed(reach[:-1]), reversed(used)):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class _Waiting:
    """Rests that wait for a window, by length."""

    def __init__(self, window: int):
        self.window = window
        self.by_length: dict[int, list] = {}
        self.size = 0

    def add(self, length: int, rest: tuple) -> None:
        self.by_length.setdefault(length, []).append(rest)
        self.size += 1

    def take(self, length: int) -> tuple:
        rests = self.by_length[length]
        rest = rests.pop()
        if not rests:
            del self.by_length[length]
        self.size -= 1
        return rest

    def next_window(self) -> list[tuple]:
        longest = max(self.by_length)
        chosen = [self.take(longest)]
        counts = {length: len(rests) for length, rests in self.by_length.items()}
        for length, count in fill(self.window - longest, counts).items():
            chosen += [self.take(length) for _ in range(count)]
        return chosen


class _Encoder(dict):
    """Token ids of words as little-endian 32-bit integers.

    Tokens never cross white space in the vocabularies this takes, so a text's
    ids are those of its words in order.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            # Straight to the merges: several times faster for single words.
            ids = []
            for piece in _PIECE.findall(word.lower()):
                if not piece.isascii():
                    piece = piece.encode().decode("latin-1").translate(_LETTERS)
                ids += [token.id for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _WORD.findall(text or "")))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, keys: tuple[str, ...] = ("doc_id",), text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece: ``keys``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.

    ``vocabulary`` is a tokenizer file whose tokens never cross white space.
    Every document ends with ``end_id``, so a null or empty text gives one piece
    of one token.  Repeated rows are packed each on its own.  Each task packs the
    documents that it reads; its last sequences may be short.
    """
    named = {f.name: f for f in docs.schema.fields}
    schema = T.StructType([*(named[k] for k in keys), *PIECE])
    arrow_types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting = _encoder(vocabulary), _Waiting(window)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def lay(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for key, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((*key, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema.fields)
            kinds = [*key_types, *arrow_types]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], schema.fieldNames())

        for batch in batches:
            key_types = [batch.schema.field(k).type for k in keys]
            for value, *key in zip(batch.column(text), *(batch.column(k) for k in keys)):
                key = [k.as_py() for k in key]
                ids = encoder.encode(value.as_py()) + end
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    lay([(key, start, ids[4 * start : 4 * (start + window)], total)])
                if whole < total:
                    waiting.add(total - whole, (key, whole, ids[4 * whole :], total))
                if waiting.size > MOST_WAITING:
                    while waiting.size > RESERVE:
                        lay(waiting.next_window())
                if len(rows) > 2_000:
                    yield flush()
        while waiting.size:
            lay(waiting.next_window())
            if len(rows) > 2_000:
                yield flush()
        if rows:
            yield flush()

    return docs.select(*(f"`{k}`" for k in keys), f"`{text}`").mapInArrow(pack, schema)
