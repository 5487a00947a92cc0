"""Prepares the documents of a folder for training, stage by stage.

Toxic documents go, lines that many documents share go, one document of each
group of near-equal texts stays, documents with benchmark questions go, and the
rest is tokenised and packed.  Each stage takes what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import decontamination, jaccard_join, line_dedup, packing, queries, toxicity
from chargeflow.llm.tables import stored, unused


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half."""
    model = toxicity.train(docs, queries.read(spark, folder, "labels").where(~queries.held_out()))
    score = unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).drop(score)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less the lines that ten or more of them have."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group; texts without words stay.

    Rows that repeat both id and text stay once.  Rows without an id stay unless
    their group has one with an id.
    """
    groups = jaccard_join.similar_documents(docs)
    head = unused(docs, "head")
    heads = groups.where("n_shingles = 0 OR doc_id <=> component_id").select(F.col("doc_id").alias(head)).distinct()
    kept = docs.join(heads, F.col("doc_id").eqNullSafe(F.col(head)), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = unused(docs, "leaks")
    marked = decontamination.mark_leaks(docs, queries.read(spark, folder, "benchmark"), leaks=leaks)
    return marked.where(F.size(leaks) == 0).drop(leaks)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in sequences of equal length."""
    return packing.pack_documents(docs, queries.vocabulary(queries.PACKED_VOCABULARY), queries.PACKED_END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_shared_lines),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents, storing each result."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
