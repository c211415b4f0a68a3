"""Draw the documents of a corpus that look most like a target set.

Importance resampling by hashed words (Xie et al., "Data Selection for Language Models via
Importance Resampling", NeurIPS 2023): words fall into buckets, each bucket gains by how much
more often the target uses it than the corpus, and a document weighs the sum of its words'
gains.  Gumbel noise on the weights turns "the highest scores" into a draw without replacement.

The lowest score drawn is found without sorting the corpus: each round splits the rows still
in question at the weighted median of their tasks' medians, which settles at least a quarter
of them.  Only the drawn rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.llm.byte_pairs import CACHED_WORDS, small_batches

BUCKETS = 10_000
#: Gains and scores are whole thousandths.
SCALE = 1000
SEED = 2024
PERCENT = 10
LEAST_WORDS = 20
SEGMENT_BYTES = 1 << 20
#: Rows whose median one task reports at a time.
MEDIAN_ROWS = 1 << 20
LAST_ID = (1 << 63) - 1

#: Words are letters, digits and non-ASCII characters, A-Z as a-z; every other byte separates.
WORD_BYTES = bytes((ord(chr(b).lower()) if chr(b).isalnum() else 0x20) if b < 0x80 else b for b in range(256))


class _Buckets(dict):
    """Bucket of every word, worked out at first sight; emptied when full, which bounds its memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = zlib.crc32(word) % BUCKETS
        return self[word]


def _word_buckets(text: bytes | None, known: _Buckets) -> Iterator[np.ndarray]:
    """Buckets of a text's words, a segment of the text at a time."""
    plain, low = (text or b"").translate(WORD_BYTES), 0
    while low < len(plain):
        high = plain.find(b" ", low + SEGMENT_BYTES)
        high = len(plain) if high < 0 else high
        words = plain[low:high].split()
        yield np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        low = high


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            for text in batch["text"].cast(pa.binary()):
                for buckets in _word_buckets(text.as_py(), known):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(totals[used])})

    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of how much likelier the target is to use each bucket, by counts plus one, rounded down."""
    a, b = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1) * a / ((s + 1) * b))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise that depends on the seed and the document's id alone."""
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((draw + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score`` of every document: its words, their gains, and the gains with noise."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for batch in small_batches(batches):
            sums = np.zeros((2, len(batch)), np.int64)
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                for buckets in _word_buckets(text.as_py(), known):
                    sums[:, i] += len(buckets), shared.value[buckets].sum()
            noise = np.array([_noise(doc_id, seed) for doc_id in batch["doc_id"].to_pylist()], np.int64)
            columns = [batch["doc_id"], *map(pa.array, sums), pa.array(sums[1] + noise)]
            yield pa.record_batch(columns, ["doc_id", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, n_features long, weight long, score long")


Key = tuple[int, int, int]
ORDER = ["falling", "id", "row"]


def _with_key(scored: DataFrame) -> DataFrame:
    """Number the rows and add what they are drawn by: highest score, then smallest id, then row."""
    return scored.withColumns({
        "falling": -F.col("score"), "id": F.coalesce("doc_id", F.lit(LAST_ID)), "row": F.monotonically_increasing_id()
    })


def _until(key: Key) -> Column:
    return F.struct(*ORDER) <= F.struct(*[F.lit(part).cast("long").alias(name) for name, part in zip(ORDER, key)])


def _medians(keys: DataFrame, pivot: Key | None) -> list[tuple[bool, int, Key]]:
    """Size and median of the keys before the pivot and of those after it, for each task's rows."""

    def middle(keys: np.ndarray, after: bool) -> pa.RecordBatch:
        order = np.lexsort(keys[::-1])
        median = keys[:, order[(len(order) - 1) // 2]]
        return pa.record_batch([pa.array([v]) for v in (after, len(order), *median.tolist())], ["after", "n", *ORDER])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {False: [], True: []}
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in ORDER])
            after, same = np.zeros(len(batch), bool), np.ones(len(batch), bool)
            if pivot:
                for own, limit in zip(keys, pivot):
                    after |= same & (own > limit)
                    same &= own == limit
                keys, after = keys[:, ~same], after[~same]
            for side, rows in held.items():
                rows.append(keys[:, after == side])
                if sum(part.shape[1] for part in rows) >= MEDIAN_ROWS:
                    yield middle(np.concatenate(rows, axis=1), side)
                    rows.clear()
        for side, rows in held.items():
            if sum(part.shape[1] for part in rows):
                yield middle(np.concatenate(rows, axis=1), side)

    found = keys.select(*ORDER).mapInArrow(split, "after boolean, n long, falling long, id long, row long")
    return [(after, n, tuple(key)) for after, n, *key in found.collect()]


def nth_key(keys: DataFrame, n: int) -> Key:
    """The ``n``-th smallest key, counted from 1, of rows with different keys."""
    pivot: Key | None = None
    while True:
        sides = _medians(keys, pivot)
        before = sum(size for after, size, _ in sides if not after)
        if pivot and n == before + 1:
            return pivot
        after = n > before
        if after:
            n -= before + 1
        if pivot:
            keys = keys.where(~_until(pivot) & (F.col("falling") >= pivot[0]) if after else _until(pivot) & (F.col("falling") <= pivot[0]))
        # The weighted median: half of the rows belong to medians up to it.
        medians = sorted((key, size) for side, size, key in sides if side == after)
        passed = np.cumsum([size for _, size in medians])
        pivot = medians[int(np.searchsorted(passed, passed[-1] / 2))][0]


def _ranked(drawn: DataFrame) -> DataFrame:
    """Number rows from 1 in the order of their keys: by their place in each sorted part, and the parts before it."""
    placed = materialise(drawn.orderBy(*ORDER).withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task that sorted.
    before = F.broadcast(sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("before")))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(before, part == F.col("part")).withColumn("rank", rank)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, those most like the target's texts.

    ``docs`` has ``doc_id, text``; ``target`` has ``text``.  Returns every document's ``doc_id``,
    ``n_features`` (words), ``weight``, ``score`` and ``rank``: 1, 2, 3... for the drawn ones by
    falling score, ties to the smaller id, and null for the others.  A null text has no words;
    a null id comes last among equal scores.  Rows with the same id have the same noise but
    count one by one.  Without documents, or if too few are long enough, nothing is drawn.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialise(_with_key(score_documents(docs, gains, seed)), "scored-documents")
    eligible = scored.where(F.col("n_features") >= least_words)
    n = percent * eligible.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    is_drawn = (F.col("n_features") >= least_words) & _until(nth_key(eligible, n))
    others = scored.where(~is_drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return _ranked(scored.where(is_drawn)).select(*columns, "rank").unionByName(others)
