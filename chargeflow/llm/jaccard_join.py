"""Exact similarity join of documents by their word shingles.

Texts with equal shingle sets are one set.  Shingles are counted over the whole
corpus first, since two sets of 80 % likeness share most of their shingles: a
set with too few shared ones links with nothing, and two sets that link share
one of each other's rarest.  Sets that meet in a rare shingle form families, and
only within families are overlaps counted: as the product of the incidence
matrix of sets and shingles with its transpose, block by block, leaving out the
pairs whose sizes rule them out as soon as they do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.components import connected_components
from chargeflow.llm.tables import stored
from chargeflow.llm.text_hash import mix, shingle_set

WIDTH = 5
LEAST_PERCENT = 80
BLOCK_SETS = 512  # sets on each side of a matrix block
BLOCK_SHINGLES = 4096


def _set_id(shingles: np.ndarray) -> int:
    """Hash of a whole set; 0 is the empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(len(shingles))), keepdims=True)).view(np.int64)[0]) or 1


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte by byte: the leading ones repeat and compress well."""
    return np.ascontiguousarray(hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").reshape(-1).astype(np.uint64)


def _least_shared(size, percent: int):
    """Shingles that a set of ``size`` shares at least with any set it links to."""
    return -(-percent * size // 100)


def shingle_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(doc_id, set_id, n_shingles) for every row."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(_set_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64())],
                ["doc_id", "set_id", "n_shingles"],
            )

    return docs.select(doc_id, text).mapInArrow(measure, f"doc_id {kind}, set_id bigint, n_shingles bigint")


def _postings(docs: DataFrame, text: str, width: int, parts: int) -> DataFrame:
    """Blocks of (shingle, set) pairs: one row per part of the hash range and batch.

    ``owner`` numbers the sets of ``sets``, an array of (set_id, size) pairs.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for value in batch.column(0):
                shingles = shingle_set(value.as_py(), width)
                if len(shingles):
                    sets[_set_id(shingles)] = shingles
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets.values()], np.int64)
            keys = np.column_stack([np.fromiter(sets, np.int64, len(sets)), sizes])
            hashes = np.concatenate(list(sets.values()))
            owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            rows = []
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    used, owner = np.unique(owners[a:b], return_inverse=True)
                    rows.append((k, _pack(hashes[a:b]), owner.astype(np.uint16).tobytes(), keys[used].tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["part", "shingles", "owners", "sets"]
            )

    return docs.select(text).mapInArrow(emit, "part int, shingles binary, owners binary, sets binary")


def _shared(parts: int):
    """Keeps the shingles that two or more sets have, with their counts, and deals
    them out by set."""

    def count(block: pd.DataFrame) -> pd.DataFrame:
        hashes, sets = [], []
        for shingles, owners, keys in zip(block["shingles"], block["owners"], block["sets"]):
            hashes.append(_unpack(shingles))
            sets.append(np.frombuffer(keys, np.int64).reshape(-1, 2)[np.frombuffer(owners, np.uint16)])
        hashes, sets = np.concatenate(hashes), np.concatenate(sets)
        order = np.lexsort((sets[:, 0], hashes))
        hashes, sets = hashes[order], sets[order]
        new = np.ones(len(hashes), bool)  # copies of a set come from several batches
        new[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:, 0] != sets[:-1, 0])
        hashes, sets = hashes[new], sets[new]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        counts = counts[inverse]
        both = counts > 1
        hashes, sets, counts = hashes[both], sets[both], counts[both]
        home = sets[:, 0] % parts
        order = np.lexsort((sets[:, 0], home))
        cuts = np.searchsorted(home[order], np.arange(parts + 1))
        rows = []
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                own = order[a:b]
                rows.append((k, _pack(hashes[own]), sets[own].tobytes(), np.minimum(counts[own], 2**31).astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["home", "shingles", "sets", "counts"])

    return count


def _candidates(percent: int):
    """Sets with enough shared shingles, and the rare ones by which they are found."""

    def choose(block: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([_unpack(x) for x in block["shingles"]])
        sets = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 2) for x in block["sets"]])
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in block["counts"]])
        order = np.lexsort((hashes, counts, sets[:, 0]))
        hashes, sets = hashes[order].view(np.int64), sets[order]
        starts = np.flatnonzero(np.concatenate([[True], sets[1:, 0] != sets[:-1, 0]]))
        rows = []
        for a, b in zip(starts, [*starts[1:], len(sets)]):
            set_id, size = map(int, sets[a])
            least = _least_shared(size, percent)
            if b - a >= least:
                # The rarest size - least + 1 of the set; those of its own come first.
                rare = size - least + 1 - (size - (b - a))
                rows.append((set_id, size, np.sort(hashes[a:b]).tobytes(), hashes[a : a + max(rare, 0)].tolist()))
        return pd.DataFrame(rows, columns=["set_id", "size", "shingles", "rare"])

    return choose


def overlaps(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` link to which of ``right``.

    The matrix product runs over blocks of shingles.  Rows and columns drop out
    once none of their pairs can still reach the overlap that its sizes ask for.
    """
    sizes_a, sizes_b = (np.array([s[0] for s in side]) for side in (left, right))
    sets_a, sets_b = ([s[1] for s in side] for side in (left, right))
    total = sizes_a[:, None] + sizes_b[None, :]
    needed = -(-percent * total // (100 + percent))
    columns = np.intersect1d(np.concatenate(sets_a), np.concatenate(sets_b))
    found = np.zeros(total.shape, np.float32)
    open_pairs = np.minimum(sizes_a[:, None], sizes_b[None, :]) >= needed
    rest_a, rest_b = (np.array([len(s) for s in side]) for side in (sets_a, sets_b))
    for start in range(0, len(columns), BLOCK_SHINGLES):
        rows, cols = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        if not len(rows):
            break
        block = columns[start : start + BLOCK_SHINGLES]
        part_a, part_b = (_incidence([side[k] for k in use], block) for side, use in ((sets_a, rows), (sets_b, cols)))
        found[np.ix_(rows, cols)] += part_a @ part_b.T
        last = block[-1]
        rest_a[rows] = [len(sets_a[k]) - np.searchsorted(sets_a[k], last, "right") for k in rows]
        rest_b[cols] = [len(sets_b[k]) - np.searchsorted(sets_b[k], last, "right") for k in cols]
        open_pairs &= found + np.minimum(rest_a[:, None], rest_b[None, :]) >= needed
    return open_pairs & (found >= needed)


def _incidence(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    for row, own in enumerate(sets):
        own = own[np.searchsorted(own, columns[0]) : np.searchsorted(own, columns[-1], "right")]
        place = np.searchsorted(columns, own)
        matrix[row, place[columns[place] == own]] = 1
    return matrix


def _links(percent: int):
    """Links of one pair of blocks of a family, as edges that connect the same sets."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [(size, np.frombuffer(x, np.int64)) for size, x in zip(rows["size"], rows["shingles"])]
        ids, first = rows["set_id"].to_numpy(), rows["block"].to_numpy() == rows["first"].iloc[0]
        a = np.flatnonzero(first)
        b = a if rows["first"].iloc[0] == rows["second"].iloc[0] else np.flatnonzero(~first)
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        matrix = overlaps([sets[k] for k in a], [sets[k] for k in b], percent)
        # Each set points at the least set that it is found to be connected with.
        label_a, label_b = a.copy(), np.full(len(b), len(sets))
        while True:
            new_b = np.minimum(label_b, np.where(matrix, label_a[:, None], len(sets)).min(0))
            new_a = np.minimum(label_a, np.where(matrix, new_b[None, :], len(sets)).min(1))
            if (new_a == label_a).all() and (new_b == label_b).all():
                break
            label_a, label_b = new_a, new_b
        linked = label_b < len(sets)
        return pd.DataFrame(
            {"a": np.concatenate([ids[a], ids[b][linked]]), "b": np.concatenate([ids[label_a], ids[label_b[linked]]])}
        )

    return link


def linked_sets(docs: DataFrame, text: str = "text", width: int = WIDTH, percent: int = LEAST_PERCENT) -> DataFrame:
    """(node, component) of every shingle set that links with another one."""
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = _postings(docs, text, width, parts).groupBy("part").applyInPandas(
        _shared(parts), "home int, shingles binary, sets binary, counts binary"
    )
    chosen = shared.groupBy("home").applyInPandas(
        _candidates(percent), "set_id bigint, size bigint, shingles binary, rare array<bigint>"
    )
    candidates = stored(chosen, "jaccard-candidates")
    rare = candidates.select("set_id", F.explode("rare").alias("shingle"))
    heads = rare.groupBy("shingle").agg(F.min("set_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    meet = rare.join(heads, "shingle").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    families = connected_components(meet, "jaccard-families").withColumnRenamed("node", "set_id")
    sizes = families.groupBy("component").agg(F.expr(f"(count(*) - 1) div {BLOCK_SETS} + 1").alias("n_blocks"))
    placed = (
        candidates.drop("rare")
        .join(families, "set_id")
        .join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .drop("other", "n_blocks")
    )
    edges = placed.groupBy("component", "first", "second").applyInPandas(_links(percent), "a bigint, b bigint")
    return connected_components(edges, "jaccard-links")


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = LEAST_PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Two rows link if the Jaccard index of their shingle sets is at least
    ``percent`` / 100; ``component_id`` is the least id that links lead to.  Rows
    without words have no shingles and link with nothing.  Rows with a null id
    take part like others; a component has a null id only if all its rows have.
    """
    sets = stored(shingle_sets(docs, doc_id, text, width), "jaccard-sets")
    links = linked_sets(docs, text, width, percent).select(F.col("node").alias("set_id"), "component")
    least = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = stored(least.join(links, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "jaccard-groups")
    heads = grouped.groupBy("component").agg(F.min("least").alias("head"))
    named = grouped.join(heads, "component").select("set_id", "head")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id")).alias("component_id")
    )
