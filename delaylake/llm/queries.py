"""Corpus jobs over the tables of one folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm import (
    conversations,
    decontamination,
    packing,
    piece_counts,
    resampling,
    secrets,
    similar_texts,
    similar_vectors,
    surrogates,
    token_files,
    top_scores,
)
from delaylake.session import fresh_location

SEQUENCE_TOKENS = 1024
#: Who owns a document, and in which repository: a source keeps one repository for each language.
OWNER, REPOSITORY = "source", "concat_ws('/', source, lang)"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def _spelled(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by kind, all spans, and how many look live."""
    found = secrets.secret_spans(_table(spark, folder, "documents"), OWNER, REPOSITORY)
    base = [k.name for k in secrets.KINDS if not k.only_live]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_spelled(of(*base)), 256).alias("base_sha256"),
        _spelled(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s.live)).cast("long").alias("n_shared"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    return piece_counts.piece_counts(_table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered training text of every conversation that no longer one contains."""
    return conversations.render_conversations(_table(spark, folder, "conversations"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages word for word, and of which items."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    hit = decontamination.covered_words(F.col("matches"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to seekable files, and list the documents as read back from them."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), fresh_location(spark, "token-id-files"))
    return token_files.token_file_contents(files)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_texts.similar_texts(_table(spark, folder, "documents"))


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data.

    The key comes from the session setting ``spark.delaylake.surrogateKey``.  Without it every
    run draws a secret key of its own, so that nobody can test guesses against the surrogates.
    """
    key = spark.conf.get("spark.delaylake.surrogateKey", None) or token_hex(32)
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, in steps of 1/64."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", top_scores.whole_weights("embedding").alias("weights"))
    return top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document by likeness to benchmark texts, and the rank of the drawn tenth."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
