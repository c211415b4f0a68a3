"""Packing documents into fixed-length training sequences.

Pieces are dealt evenly into groups of bounded size and packed group by group:
best fit decreasing first, then a local search among the bins that are not full.
Pieces of sequences that stay underfull meet again in the next, smaller round.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.llm.byte_pairs import END_OF_DOCUMENT, default_tokenizer, encoder, small_batches

GROUP_PIECES = 32_768
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int, tokenizer_path: str | None = None) -> DataFrame:
    """Token runs of every document (``doc_id, text``), each at most ``capacity`` long.

    A document's ids end with the end id; null text is empty, so it has that id alone.
    Longer documents are cut from the end, so only the first piece may be shorter.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode_all, np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            tokens, bounds = encode(batch["text"])
            for key, low, high in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = tokens[low:high].tobytes() + end
                total = len(ids) // 4
                begin = 0
                for piece, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    rows.append((key, piece, begin, stop - begin, zlib.crc32(ids[4 * begin : 4 * stop])))
                    begin = stop
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[i]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[place].append(i)
        else:
            room, place = capacity, len(bins)
            bins.append([i])
        room -= length
        if room:
            with_room[room].append(place)
            rooms |= 1 << room
    return bins


class _Bin:
    """An underfull bin: its room and its pieces as sorted (length, number)."""

    def __init__(self, pieces: list[tuple[int, int]], capacity: int) -> None:
        self.pieces, self.room = sorted(pieces), capacity - sum(p[0] for p in pieces)

    def swap(self, gone: list[tuple[int, int]], come: list[tuple[int, int]]) -> None:
        for piece in gone:
            self.pieces.remove(piece)
        for piece in come:
            insort(self.pieces, piece)
        self.room += sum(p[0] for p in gone) - sum(p[0] for p in come)


def _best_exchange(source: _Bin, target: _Bin) -> tuple[int, list, list]:
    """The exchange that fills ``target`` most: one or two pieces in, none or one out."""
    best: tuple[int, list, list] = (0, [], [])
    own = source.pieces
    offers = [[p] for p in own] + [[own[i], own[i + 1]] for i in range(len(own) - 1)]
    for offer in offers:
        size = sum(p[0] for p in offer)
        if size <= target.room:
            if size > best[0]:
                best = (size, offer, [])
            continue
        at = bisect_left(target.pieces, (size - target.room, -1))
        if at < len(target.pieces):
            gain = size - target.pieces[at][0]
            if gain > best[0]:
                best = (gain, offer, [target.pieces[at]])
    return best


def local_search(bins: list[list[tuple[int, int]]], capacity: int) -> list[list[tuple[int, int]]]:
    """Empty bins by moves and swaps that each raise the sum of squared fills.

    The emptiest bin gives pieces to fuller ones: it moves a piece, or swaps one or two of
    its pieces for a smaller one.  That always raises the sum, so the search ends; a bin
    that can give nothing more stays as it is.
    """
    waiting = sorted((_Bin(b, capacity) for b in bins), key=lambda b: b.room)
    settled: list[_Bin] = []
    while waiting:
        source = waiting.pop()
        moved = True
        while moved and source.pieces:
            moved = False
            for target in waiting:
                if target.room and target.room <= source.room and source.pieces:
                    gain, come, gone = _best_exchange(source, target)
                    if gain:
                        source.swap(come, gone)
                        target.swap(gone, come)
                        moved = True
        if source.pieces:
            settled.append(source)
    return [b.pieces for b in settled]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers, no bin over ``capacity``."""
    bins = best_fit(lengths, capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    underfull = [[(lengths[i], i) for i in b] for b, f in zip(bins, fill) if f < capacity]
    return [b for b, f in zip(bins, fill) if f == capacity] + [
        [i for _, i in b] for b in local_search(underfull, capacity)
    ]


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Offsets in a sequence run gapless from 0.  All other columns stay.  Repeated rows are
    packed as rows of their own; an empty table stays empty.
    """
    columns = pieces.columns

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        full = np.zeros(len(lengths), bool)
        first = group["_group"][0].as_py() << 32
        for number, members in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = first + number, at
                at += lengths[i]
            full[members] = at == capacity
        table = group.select(columns)
        for name, values in (("sequence_id", sequence), ("offset", offset), ("_full", full)):
            table = table.append_column(name, pa.array(values))
        return table

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    done, waiting, count, first_group = [], materialise(pieces, "pieces"), None, 0
    while True:
        before, count = count, waiting.count()
        groups = -(-count // group_pieces) or 1
        group = F.monotonically_increasing_id() % groups + first_group
        dealt = waiting.withColumn("_group", group).groupBy("_group")
        packed = materialise(dealt.applyInArrow(pack, f"{schema}, sequence_id long, offset long, _full boolean"), "packed")
        first_group += groups
        if groups == 1 or (before is not None and 2 * count > before):
            done.append(packed)
            break
        done.append(packed.filter("_full"))
        waiting = packed.filter("NOT _full").select(columns)
    return reduce(DataFrame.unionByName, done).drop("_full")
