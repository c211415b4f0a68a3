"""Stretches of a text that repeat themselves word for word, and texts without the repeats.

The words of many texts become one grammar by recompression (Jez, "Recompression: a simple
and powerful technique for word equations", J. ACM 2016): rounds that replace every block of
equal symbols by one symbol, then pairs of neighbours by one each, until one symbol is left.
Equal stretches of words get equal symbols but for a few at their borders, so two places are
compared by climbing the grammar while their symbols agree and coming down again where they
don't ("Longest common extensions with recompression", CPM 2017).

A run with period q and at least four repeats covers a place i and i + q for some i on the
grid 0, 3q, 6q...  All periods together have few such places, about n log n / 3; where the
words agree, the grammar tells how far the repetition reaches to either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.byte_pairs import small_batches

#: A run is at least so many times as long as its period, and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Words taken into one grammar (a longer text has its own), and grid places looked at together.
GRAMMAR_WORDS = 1 << 19
GRID_PLACES = 1 << 21

RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """Symbols of one round, and how the next round groups them."""

    names: np.ndarray
    #: Whether the groups are blocks of one symbol; otherwise they are pairs and single symbols.
    blocks: bool = False
    #: The group of every symbol, and the first symbol of every group (plus the end).
    group: np.ndarray | None = None
    first: np.ndarray | None = None

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        if self.group is None:
            return Level(self.names[::-1])
        last = len(self.first) - 2
        return Level(self.names[::-1], self.blocks, last - self.group[::-1], len(self.names) - self.first[::-1])


def _name(left: np.ndarray, right: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """Equal names for equal pairs of numbers, from ``free`` on, and the next free name."""
    found, names = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
    return (names + free).astype(np.int32), free + len(found)


def build_grammar(names: np.ndarray, free: int) -> list[Level]:
    """Levels of the grammar of ``names``, which are all below ``free``."""
    rng = np.random.default_rng(11)
    levels = [Level(names)]

    def regroup(first_of_group: np.ndarray, blocks: bool) -> np.ndarray:
        level = levels[-1]
        level.blocks, level.group = blocks, np.cumsum(first_of_group, dtype=np.int32) - np.int32(1)
        begins = np.flatnonzero(first_of_group).astype(np.int32)
        level.first = np.append(begins, np.int32(len(level.names)))
        return level.names[begins]

    while len(names) > 1:
        new = np.append(True, names[1:] != names[:-1])
        if not new.all():
            grouped = regroup(new, True)
            sizes = np.diff(levels[-1].first)
            many = np.flatnonzero(sizes > 1)
            grouped[many], free = _name(grouped[many], sizes[many], free)
            names = grouped
            levels.append(Level(names))
        # Every symbol falls on one of two sides at random; a left one followed by a right one is a pair.
        side = (names.astype(np.uint32) * np.uint32(rng.integers(1 << 31) * 2 + 1)) >> np.uint32(31)
        pairs = np.flatnonzero(side[:-1] < side[1:])
        if len(pairs):
            new = np.ones(len(names), bool)
            new[pairs + 1] = False
            grouped = regroup(new, False)
            grouped[levels[-1].group[pairs]], free = _name(names[pairs], names[pairs + 1], free)
            names = grouped
            levels.append(Level(names))
    return levels


def _step(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray | int:
    """How many symbols two places with equal symbols surely share: the rest of a block, or one."""
    if not level.blocks:
        return 1
    return np.minimum(level.first[level.group[a] + 1] - a, level.first[level.group[b] + 1] - b)


def common_extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, for places ``a < b`` of the same texts.

    Texts must end with a word that occurs nowhere else.
    """
    at, other = a.astype(np.int64), b.astype(np.int64)
    turned = np.zeros(len(at), np.int16)
    climbing = np.arange(len(at))
    for height, level in enumerate(levels):
        if not len(climbing):
            break
        turned[climbing] = height
        climbing = climbing[level.names[at[climbing]] == level.names[other[climbing]]]
        if level.group is None:
            break
        x, y = at[climbing], other[climbing]
        inside = (level.first[level.group[x]] != x) | (level.first[level.group[y]] != y)
        step = np.where(inside, _step(level, x, y), 0)
        x, y = x + step, y + step
        at[climbing], other[climbing] = x, y
        aligned = (level.first[level.group[x]] == x) & (level.first[level.group[y]] == y)
        climbing = climbing[aligned]
        at[climbing], other[climbing] = level.group[x[aligned]], level.group[y[aligned]]
    order = np.argsort(-turned, kind="stable")
    heights = -turned[order]
    for height in range(int(turned.max(initial=0)), 0, -1):
        coming = order[: np.searchsorted(heights, -height, "right")]
        level = levels[height - 1]
        x, y = level.first[at[coming]].astype(np.int64), level.first[other[coming]].astype(np.int64)
        step = np.where(level.names[x] == level.names[y], _step(level, x, y), 0)
        at[coming], other[coming] = x + step, y + step
    return at - a


def _grid(sizes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which some run of a text must show, in parts of bounded size."""
    longest = sizes // LEAST_REPEATS
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    spacing = (LEAST_REPEATS - 1) * period
    places = -(-(sizes[text] - period) // spacing)
    ends = np.cumsum(places)
    low = 0
    while low < len(text):
        done = ends[low] - places[low]
        high = max(low + 1, int(np.searchsorted(ends, done + GRID_PLACES, "right")))
        part, times = slice(low, high), places[low:high]
        number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        yield np.repeat(begins[text[part]], times) + number * np.repeat(spacing[part], times), np.repeat(period[part], times)
        low = high


def find_runs(texts: list[np.ndarray], free: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, in this order; words are numbers below ``free``."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # A word of its own before, between and after the texts keeps every extension inside its text.
    begins = np.cumsum(sizes + 1) - sizes
    names = np.empty(sizes.sum() + len(sizes) + 1, np.int32)
    names[np.append(0, begins + sizes)] = free + np.arange(len(sizes) + 1)
    for begin, text in zip(begins, texts):
        names[begin : begin + len(text)] = text
    candidates = []
    for place, period in _grid(sizes, begins):
        agree = names[place] == names[place + period]
        candidates.append((place[agree], period[agree]))
    place, period = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*candidates)) if candidates else (sizes[:0],) * 2
    if not len(place):
        return (place,) * 4
    levels = build_grammar(names, free + len(sizes) + 1)
    after = common_extensions(levels, place, place + period)
    mirror, end = [level.mirrored() for level in levels], len(names) - 1
    before = common_extensions(mirror, end - (place + period - 1), end - (place - 1))
    start, length = place - before, before + period + after
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    # A run shows once for each grid place and multiple of its period: the smallest period is its own.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    text = np.searchsorted(begins, start, "right") - 1
    return text[order], (start - begins[text])[order], length[order], period[order]


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _groups(words: list[list[bytes]]) -> Iterator[slice]:
    """Neighbouring texts that together have about GRAMMAR_WORDS words."""
    low = total = 0
    for high, own in enumerate(words):
        if total and total + len(own) > GRAMMAR_WORDS:
            yield slice(low, high)
            low, total = high, 0
        total += len(own)
    yield slice(low, len(words))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text of ``doc_id, text``, and the text with one period left of each.

    Words are separated by ASCII white space and compared exactly.  A run is a stretch of
    words with smallest period q, at least four periods and six words long, that can't be
    extended to either side.  Returns ``doc_id``, ``runs`` (``start`` and ``length`` in words,
    ``period``; by start, then period) and ``text``: the words that no run holds after its
    first period, joined by single spaces.  Null texts and texts without words have no runs
    and an empty text.  Repeated rows and null ids stay as they are; other columns are left
    out.  Memory grows with the longest single text, and nothing is shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            split = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
            for part in _groups(split):
                words, numbers = split[part], _Numbers()
                numbered = [np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)) for own in words]
                text, start, length, period = find_runs(numbered, len(numbers))
                bounds = np.searchsorted(text, np.arange(len(words) + 1))
                for number in np.unique(text):
                    repeated = np.zeros(len(words[number]) + 1, np.int64)
                    own = slice(bounds[number], bounds[number + 1])
                    np.add.at(repeated, start[own] + period[own], 1)
                    np.add.at(repeated, start[own] + length[own], -1)
                    words[number] = [words[number][i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(RUN_TYPE))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][part],
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                    "text": pa.array([b" ".join(own) for own in words], pa.binary()).cast(pa.string()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, runs {RUNS}, text string")


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, the first of equal ones; null without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    best = F.col("best")
    return collapse_runs(docs).withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
