"""Verbatim passages of a test set in a training corpus, found with suffix arrays.

Each task takes a shard of whole documents, sorts the word suffixes that can begin a
match, and binary-searches every suffix of the test items in them.  A match found is
extended to its full length.  Documents never leave their task and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.byte_pairs import small_batches
from delaylake.llm.words import ALPHANUMERIC, hashed_words, shingles

WINDOW = 10
BLOCK_BYTES = 8 << 20
HEAD_BITS = 20
MATCHES = "array<struct<item_id: long, item_start: int, doc_start: int, length: int>>"
AFTER_ANY = b"\xff" * 9


class TestItems:
    """A block of test items, with the head of every suffix that a match could begin with."""

    def __init__(self, keys: list[int | None], texts: list[str | None], window: int) -> None:
        words, bounds = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.window, self.keys = window, keys
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.suffixes = []
        for number, own in enumerate(self.words):
            size = min(window, len(own))
            ordered = own.astype(">u8").tobytes()
            for start in range(len(own) - size + 1 if size else 0):
                self.suffixes.append((number, start, ordered[8 * start : 8 * (start + size)]))
        # Which first words, or first two, occur at all: most corpus suffixes can be left out at once.
        self.lead = min([2, *(len(head) // 8 for *_, head in self.suffixes)])
        self.heads = np.zeros(1 << HEAD_BITS, bool)
        for number, start, _ in self.suffixes:
            self.heads[self.slots(self.words[number][start : start + self.lead])] = True

    def slots(self, words: np.ndarray) -> np.ndarray:
        return (shingles(words, self.lead) >> np.uint64(64 - HEAD_BITS)).astype(np.int64)


def shard_matches(words: np.ndarray, bounds: np.ndarray, items: TestItems) -> dict[int, list[tuple]]:
    """Longest matches per document of a shard: (item, start in item, start in document, length)."""
    if not items.suffixes or len(words) < items.lead:
        return {}
    starts = np.flatnonzero(items.heads[items.slots(words)])
    docs = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(starts + items.window, bounds[docs + 1])
    ordered = words.astype(">u8").tobytes()
    suffix_array = sorted((ordered[8 * a : 8 * b], a, d) for a, b, d in zip(starts.tolist(), ends.tolist(), docs.tolist()))
    found: dict[int, list[tuple]] = {}
    for number, start, head in items.suffixes:
        own = items.words[number]
        low = bisect_left(suffix_array, (head,))
        high = bisect_left(suffix_array, (head + AFTER_ANY,), low)
        for _, place, doc in suffix_array[low:high]:
            first = int(bounds[doc])
            if start and place > first and own[start - 1] == words[place - 1]:
                continue  # part of a match that begins earlier
            rest = min(len(own) - start, int(bounds[doc + 1]) - place)
            differ = np.flatnonzero(own[start : start + rest] != words[place : place + rest])
            length = int(differ[0]) if len(differ) else rest
            found.setdefault(doc, []).append((items.keys[number], start, place - first, length))
    return found


def _blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[TestItems]:
    """Test items in blocks of bounded size, one in the driver at a time."""
    keys, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        keys.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_bytes:
            yield TestItems(keys, texts, window)
            keys, texts, size = [], [], 0
    yield TestItems(keys, texts, window)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document its number of words and its longest verbatim matches with test items.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``.  Returns ``doc_id``,
    ``n_words`` and ``matches`` (item, word positions in both, length), each match at least
    ``window`` words long or a whole shorter item.  Words are runs of letters, digits and
    non-ASCII characters, with A-Z as a-z; null text has none.  Repeated rows stay as they
    are, and an empty table on either side gives no match.  Test items go to the tasks in
    blocks of about ``block_bytes`` of text; the documents pass by once for each block.
    """
    spark = docs.sparkSession

    def searcher(block, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        kinds = pa.list_(pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                words, bounds = hashed_words(batch["text"], ALPHANUMERIC)
                matches = batch["matches"].to_pylist()
                for doc, spans in shard_matches(words, bounds, block.value).items():
                    matches[doc] = matches[doc] + [dict(zip(("item_id", "item_start", "doc_start", "length"), s)) for s in spans]
                columns = {"doc_id": batch["doc_id"], "n_words": pa.array(np.diff(bounds)), "matches": pa.array(matches, kinds)}
                yield pa.record_batch(columns if last else columns | {"text": batch["text"]})

        return search

    blocks = [spark.sparkContext.broadcast(block) for block in _blocks(items, window, block_bytes)]
    result = docs.select(F.col("doc_id").cast("long"), "text", F.array().cast(MATCHES).alias("matches"))
    for i, block in enumerate(blocks, 1):
        schema = f"doc_id long, n_words long, matches {MATCHES}" + ("" if i == len(blocks) else ", text string")
        result = result.mapInArrow(searcher(block, i == len(blocks)), schema)
    return result


def covered_words(matches: Column) -> Column:
    """How many words lie inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_start.alias("a"), (m.doc_start + m.length).alias("b"))))
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done.end, s.b).alias("end"),
            (done.n + F.greatest(s.b - F.greatest(done.end, s.a), F.lit(0))).alias("n"),
        ),
        lambda done: done.n,
    )
