"""Removal of lines that many documents share.

Only hashes, document keys and positions of lines are shuffled.  They are range
partitioned by hash and document, so one very frequent line spreads over many
tasks, and sorted by hash, document and position.  Each document's first
occurrence of a line counts it once; the lines to drop come back as bitmaps, of
which only words with a dropped line are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.tables import row_key, stored, unused

MIN_DOCS = 10

# A line with at least one in BUSY_LINES of all occurrences is looked up in SHARES
# tasks instead of one.  No more than BUSY_LINES lines can be that frequent.
BUSY_LINES = 1000
SHARES = 200

WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bitmaps of the lines to drop: one row per document that has any.

    Columns: ``doc`` (see ``row_key``) and ``dropped``, an array of (word, bits);
    bit b of word w stands for line 64 * w + b, and lines of absent words stay.  A
    line is dropped if at least ``min_docs`` documents have it, compared without
    outer white space and ASCII case; blank lines never are.
    """
    key = F.translate(F.btrim(F.col("line"), F.lit(WHITE_SPACE)), _UPPER, _UPPER.lower())
    lines = (
        docs.select(row_key(doc_id, text).alias("doc"), F.posexplode(_lines(text)).alias("position", "line"))
        .select("doc", "position", key.alias("key"))
        .where("key != ''")
        # Two hashes: with one of 64 bits, unlike lines of a large corpus would meet.
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "position")
    )
    # Stored, so that choosing the ranges and both uses below don't read texts again.
    lines = stored(lines, "line-hashes")
    ordered = lines.repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "position")
    per_doc = ordered.groupBy("h1", "h2", "doc").agg(F.collect_list("position").alias("positions"))
    frequent = per_doc.groupBy("h1", "h2").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    shares = F.when(F.col("n_docs") * BUSY_LINES >= lines.count(), SHARES).otherwise(1)
    frequent = frequent.select("h1", "h2", shares.alias("shares"))
    busy = F.broadcast(frequent.where(F.col("shares") > 1))
    dealt = per_doc.join(busy, ["h1", "h2"], "left").withColumn("share", F.pmod("doc", F.coalesce("shares", F.lit(1))))
    wanted = frequent.select("h1", "h2", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        dealt.join(wanted, ["h1", "h2", "share"], "left_semi")
        .select("doc", F.explode("positions").alias("position"))
        .groupBy("doc", F.expr("position div 64").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("word", "bits")).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and the counts
    ``n_lines`` (before) and ``n_dropped``.

    A null or empty text has one line, which stays; a null text stays null.  Rows
    that repeat id and text count as one document, and all of them are returned.
    Columns already called like the counts are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    key, bitmap = unused(docs, "doc"), unused(docs, "dropped")
    bitmaps = repeated_lines(docs, min_docs, doc_id, text).select(
        F.col("doc").alias(key), F.map_from_entries("dropped").alias(bitmap)
    )
    joined = docs.withColumn(key, row_key(doc_id, text)).join(bitmaps, key, "left")
    lines = _lines(text)

    def stays(_line: Column, position: Column) -> Column:
        bits = F.coalesce(F.try_element_at(bitmap, F.floor(position / 64)), F.lit(0))
        return F.getbit(bits, F.pmod(position, F.lit(64))) == 0

    kept = F.when(F.col(bitmap).isNull(), F.col(text)).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    dropped = F.aggregate(F.map_values(bitmap), F.lit(0).cast("bigint"), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        *(kept.alias(c) if c == text else F.col(f"`{c}`") for c in names),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
    )
