"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the last return
documents with their columns unchanged; ``run`` writes each stage's result before the next
one reads it, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.llm import decontamination, packing, perplexity, queries, secrets, similar_texts


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose id isn't among those of ``gone``."""
    ids = materialise(gone.select(F.col("doc_id").alias("gone_id")).distinct(), "removed-documents")
    rows = docs.select(F.struct("*").alias("row"))
    # The ids grow with the corpus, so the join takes the same, sorted way at every size.
    return rows.join(ids.hint("merge"), F.col("row.doc_id") == F.col("gone_id"), "left_anti").select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove texts that a model of trusted text finds too surprising."""
    return _without(docs, perplexity.judge_quality(docs, queries.trusted_texts(spark, folder)).where("NOT kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return _without(docs, similar_texts.similar_texts(docs).where("doc_id != component_id"))


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that repeat a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.benchmark_matches(docs, items).where(F.size("matches") > 0))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask live-looking credentials in the texts."""
    return secrets.mask_secrets(docs, queries.OWNER, queries.REPOSITORY)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, queries.SEQUENCE_TOKENS), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_texts),
    ("similar texts", keep_one_of_similar),
    ("benchmark texts", remove_benchmark_texts),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
