"""The operators applied to a folder of tables, one function per result.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` page_id, url
and html; ``benchmark`` item_id and text; ``labels`` doc_id, quality and toxic.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    page_wrappers,
    personal_data,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from chargeflow.sources.tables import table_path

CONTEXT_TOKENS = 1024
LEAST_QUALITY = 0.3
PACKED_VOCABULARY, PACKED_END_ID = "word_bpe_49k.json", 2
COUNTED_VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, read(spark, folder, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as counts, a digest and spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))

    def kind_then_start(s: Column) -> Column:
        place = F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"])
        return F.struct(place.alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))

    both = F.array_sort(F.transform(F.concat("base", "learnt"), kind_then_start))
    return found.select(
        "doc_id",
        *(_count(F.col("base"), kind) for kind in personal_data.KINDS),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(both).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = page_wrappers.extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def _toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return toxicity.train(docs, read(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; rows marked ``held_out`` were not learnt from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _toxicity_model(docs, spark, folder), score="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; rows marked ``held_out`` were not learnt from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, read(spark, folder, "labels").where(~held_out()))
    scored = quality.score_quality(docs, model, score="score")
    good = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, as counts, a digest and spans."""
    found = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(_count(F.col("secrets"), kind) for kind in kinds),
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    packed = packing.pack_documents(read(spark, folder, "documents"), vocabulary(PACKED_VOCABULARY), PACKED_END_ID)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary(COUNTED_VOCABULARY))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    return jaccard_join.similar_documents(read(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    cleaned = line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
