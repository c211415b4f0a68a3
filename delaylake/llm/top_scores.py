"""Exact best matches by inner product, one term at a time.

Vectors are rows of whole-number weights over terms (their positions).  A task keeps the
postings of a block of candidates: for every term, who has it and with what weight.  Each
term of a query scatters its weighted postings into a dense array of scores, for a chunk of
queries at once; a partial sort picks the best of the block, which are merged with the best
so far.  Every candidate gets a score, so nothing is missed.

Queries visit the candidates in blocks of bounded size, so neither side has to fit anywhere
as a whole, and each task returns no more than ``k`` matches for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.session import fresh_location

TOP = 20
SCALE = 64
#: Queries sent to the tasks together, queries scored together, and candidates in a block of postings.
QUERY_BLOCK = 1 << 14
QUERY_CHUNK = 64
CANDIDATE_BLOCK = 1 << 12
#: Score of what is no candidate.
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def whole_weights(vector: str, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Postings:
    """Non-zero weights of some vectors by term: those of term t lie from ``bounds[t]`` to ``bounds[t + 1]``."""

    vectors: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Postings:
        sizes = np.diff(column.offsets.to_numpy())
        weights = column.flatten().to_numpy()
        vectors = np.repeat(np.arange(len(sizes)), sizes)
        terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        used = np.flatnonzero(weights)
        used = used[np.argsort(terms[used], kind="stable")]
        bounds = np.searchsorted(terms[used], np.arange(sizes.max(initial=0) + 1))
        return cls(vectors[used], weights[used], bounds)

    def largest(self) -> float:
        return float(np.abs(self.weights.astype(float)).max(initial=0))

    def term(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[number], self.bounds[number + 1])
        return self.vectors[part], self.weights[part]


def accumulate(queries: Postings, low: int, high: int, candidates: Postings, n_candidates: int) -> np.ndarray:
    """Scores of every candidate (rows) for the queries from ``low`` to ``high`` (columns)."""
    terms = min(len(queries.bounds), len(candidates.bounds)) - 1
    kind = np.int32 if queries.largest() * candidates.largest() * terms < 1 << 31 else np.int64
    scores = np.zeros((n_candidates, high - low), kind)
    for term in range(terms):
        who, weights = queries.term(term)
        own = slice(*np.searchsorted(who, (low, high)))
        rows, postings = candidates.term(term)
        if own.start == own.stop or not len(rows):
            continue
        wanted = np.zeros(high - low, kind)
        wanted[who[own] - low] = weights[own]
        scores[rows] += postings.astype(kind)[:, None] * wanted
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids, ties to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        rows, columns = np.nonzero(scores >= least[:, None])
        order = np.lexsort((ids[rows, columns], ~scores[rows, columns], rows))
        starts = np.searchsorted(rows, np.arange(len(scores)))
        chosen = order[starts[:, None] + np.arange(k)]
        return scores[rows[chosen], columns[chosen]], ids[rows[chosen], columns[chosen]]
    order = np.lexsort((ids, ~scores))
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(candidates: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """``query, query_id, vec_id, score``: the best ``k`` candidates of each task for every query of a block."""
    numbers, ids = queries["query"].to_numpy(), queries["vec_id"].to_numpy()
    shared = candidates.sparkSession.sparkContext.broadcast((ids, Postings.of(queries["weights"].combine_chunks())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = shared.value
        best = np.full((len(query_ids), k), NO_SCORE), np.full((len(query_ids), k), NO_ID)
        for batch in batches:
            for start in range(0, len(batch), CANDIDATE_BLOCK):
                block = batch.slice(start, CANDIDATE_BLOCK)
                own, postings = block["vec_id"].to_numpy(), Postings.of(block["weights"])
                for low in range(0, len(query_ids), QUERY_CHUNK):
                    high = min(low + QUERY_CHUNK, len(query_ids))
                    scores = accumulate(wanted, low, high, postings, len(block)).T.astype(np.int64)
                    scores[query_ids[low:high, None] == own] = NO_SCORE
                    found = _best(scores, np.broadcast_to(own, scores.shape), k)
                    both = (np.hstack([kept[low:high], new]) for kept, new in zip(best, found))
                    for kept, new in zip(best, _best(*both, k)):
                        kept[low:high] = new
        query, place = np.nonzero(best[0] != NO_SCORE)
        columns = numbers[query], query_ids[query], best[1][query, place], best[0][query, place]
        yield pa.record_batch([pa.array(c) for c in columns], ["query", "query_id", "vec_id", "score"])

    return candidates.select("vec_id", "weights").mapInArrow(search, "query long, query_id long, vec_id long, score long")


def top_scores(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, from ``vec_id, weights``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query has fewer rows where there are fewer candidates.  Rows with the
    query's own id are no candidates.  Rows with null ids or weights take no part.  Vectors of
    different lengths are compared as if zeros filled the shorter one.  Every repeated query
    row has matches of its own.  Scores are 64-bit whole numbers and wrap around beyond that.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "weights", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    # Dealt over all of the cluster however few bytes they are, as every task compares each of its rows with all queries.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.where("vec_id IS NOT NULL AND weights IS NOT NULL").repartition(parts, "vec_id", "weights")
    candidates = materialise(dealt.withColumn("query", F.monotonically_increasing_id()), "candidate-vectors")
    queries = candidates.where("is_query")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = fresh_location(spark, "top-scores")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    for number in range(blocks):
        block = queries.where(F.pmod("query", F.lit(blocks)) == number).select("query", "vec_id", "weights").toArrow()
        ranked = _search(candidates, block, k).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(found)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(found)
