"""Exact join of texts by the Jaccard similarity of their word shingles.

Signatures follow PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity
Joins", VLDB 2006).  Sets fall into bands of about equal size.  In each band the shingle
domain is cut into partitions, more of them than two similar sets can differ in, so at
least one partition holds the same, non-empty part of both sets; a hash of that part is a
signature that they share.  Shingles found in very many texts carry no signature, or
boilerplate would bring unlike texts together; a set that has too few others left also
gets its rarest shingles as signatures, one by one, enough of them by the prefix rule.

Similar sets share not one signature but at least a number that their sizes tell.  Most sets
share fewer with all others together, so a first count, for which signatures travel packed and
without names, leaves them out.  The same numbers rule out most pairs of the rest.  The
remaining pairs form small clusters, and the sets of each cluster are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.components import connected_components
from delaylake.functions.lineage import materialise
from delaylake.llm.byte_pairs import small_batches
from delaylake.llm.words import NOT_BLANK, hashed_words, mix, shingles

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
SIMILARITY = 75
#: A shingle in more than one of so many texts is common; this bounds how many common ones there are.
COMMON_ONE_IN = 1000
#: Elements of the largest sets of a band for each partition of the domain.
PARTITION_ELEMENTS = 2.0
#: How often near copies are merged before the pairs that are left are listed.
MERGING_ROUNDS = 2
#: What part of the signatures that similar sets share is enough to merge groups, which are compared exactly later.
MERGED_ONE_IN = 3
#: From so many different groups on, a signature's groups are compared in blocks, not listed in pairs.
PAIRED_GROUPS = 40
SHARED = ["signature", "band"]
GROUP = ["node", "smallest", "largest", "together"]
FIRST = ["first", "first_smallest", "first_largest", "first_together"]
BLOCK_SETS = 1000
#: Size of the bitmaps that mark sets: 2 MB.
SLOT_BITS = 24
#: Bits of a set's name that go with each of its signatures.
NAME_BITS = 56
#: So many shingles' signatures are counted at a time.
SHARD_SHINGLES = 1 << 20
#: Text whose sets are signed at a time.
SIGNED_BYTES = 4 << 20


def _distinct(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text end to end, sorted within each, and the texts' bounds."""
    sizes = np.diff(bounds)
    ends = np.cumsum(np.append(0, np.where(sizes < SHINGLE_WORDS, sizes > 0, sizes - SHINGLE_WORDS + 1)))
    every = shingles(words, SHINGLE_WORDS)  # those that reach into the next text are left out
    found = np.empty(ends[-1], np.uint64)
    for start, size, a, b in zip(bounds.tolist(), sizes.tolist(), ends.tolist(), ends[1:].tolist()):
        found[a:b] = every[start : start + b - a] if size >= SHINGLE_WORDS else shingles(words[start : start + size], SHINGLE_WORDS)
        found[a:b].sort()
    new = np.append(True, found[1:] != found[:-1])[: len(found)]
    new[ends[:-1][np.diff(ends) > 0]] = True
    return found[new], np.append(0, np.cumsum(new))[ends]


def _set_id(elements: np.ndarray) -> int:
    """A 63-bit name of a set: equal sets have equal names."""
    return int(mix(mix(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements)))[0] >> np.uint64(1))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every text; texts without words have a null ``set_id``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            elements, bounds = _distinct(*hashed_words(batch["text"], NOT_BLANK))
            ids = [_set_id(elements[a:b]) if b > a else None for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(np.diff(bounds)), "set_id": pa.array(ids, pa.int64())})

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def common_shingles(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Shingles that many texts have, sorted; which ones exactly matters for speed only.

    Each batch reports those that are common in it, and half the frequency is enough in the
    sum, as some batches miss some.  So there can't be more of them than twice
    ``COMMON_ONE_IN`` times the mean number of shingles of a text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            elements, _ = _distinct(*hashed_words(batch["text"], NOT_BLANK))
            found, times = np.unique(elements, return_counts=True)
            often = times > max(2, len(batch) / COMMON_ONE_IN)
            yield pa.record_batch({"shingle": pa.array(found[often].view(np.int64)), "n": pa.array(times[often])})

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") > max(3, n_docs / COMMON_ONE_IN / 2)).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _signatures(elements: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Signatures of one set, such that any two different sets that are similar enough share one.

    The other arrays say with how many others each signature comes, and for which band; both
    are zero for single shingles.  The number is how many signatures any similar set shares at least.
    """
    size = len(elements)
    if size < 100 / (100 - SIMILARITY) - 1:
        return elements[:0], np.zeros(0, np.int32), np.zeros(0, np.int32), 1  # so small a set is similar to itself alone
    # Bands double in size. A set similar to a smaller one may find it in the band below.
    band = int(size).bit_length()
    rare = elements[common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] != elements] if len(common) else elements
    found, together, bands, least = [], [], [], size
    for number in (band, band - 1):
        if number < band and size * SIMILARITY > 100 * (2**number - 1):
            continue
        partitions = int(2**number / PARTITION_ELEMENTS) + 1
        place = mix(rare + np.uint64(number)) % np.uint64(partitions)
        order = np.argsort(place)
        place = place[order]
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
        if len(starts):
            found.append(mix(np.add.reduceat(mix(rare[order]), starts) + place[starts] * np.uint64(64) + np.uint64(number)))
            together.append(len(starts))
            bands.append(number)
        # In how many elements a similar set can differ: one in the same band may hold this
        # one and a third more, one in the band below is smaller.
        unlike = (100 - SIMILARITY) * size
        most = unlike // SIMILARITY if number == band else 2 * unlike // (100 + SIMILARITY)
        least = min(least, len(starts) - most)
    if least < 1:
        prefix = size - -(-size * SIMILARITY // 100) + 1
        is_common = np.isin(elements, common, assume_unique=True)
        found.append(mix(elements[np.lexsort((mix(elements), is_common))[:prefix]]))
        together.append(0)
        bands.append(0)
    times = [len(f) for f in found]
    return np.concatenate([elements[:0], *found]), *(np.repeat(np.array(c, np.int32), times) for c in (together, bands)), max(1, least)


def _different_sets(batches: Iterator[pa.RecordBatch], marks: np.ndarray | None = None) -> Iterator[dict[int, np.ndarray]]:
    """Names and elements of the sets in each slice of text that the task hasn't met before; with ``marks``, of marked ones."""
    seen: set[int] = set()
    for batch in small_batches(batches, size=SIGNED_BYTES):
        elements, bounds = _distinct(*hashed_words(batch["text"], NOT_BLANK))
        found = {}
        for a, b in zip(bounds[:-1], bounds[1:]):
            name = _set_id(elements[a:b]) if b > a else None
            if name is not None and name not in seen and (marks is None or marks[name % len(marks)]):
                seen.add(name)
                found[name] = elements[a:b]
        if found:
            yield found


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """The slots of all ``node``, eight to a byte."""
    slot = F.pmod("node", F.lit(1 << SLOT_BITS)) + 1  # buckets of a bitmap count from 1
    marked = nodes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros(1 << SLOT_BITS, bool)
    for bucket, bits in marked.toLocalIterator():
        part = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        bitmap[(bucket - 1) * len(part) : bucket * len(part)] = part
    return np.packbits(bitmap)


def _marks(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap).view(bool)


def _repeated(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    again = np.diff(ordered) == 0
    return (np.append(again, False) | np.append(False, again))[: len(ordered)]


def accompanied_sets(docs: DataFrame, common: np.ndarray, n_shingles: int) -> DataFrame:
    """Slots (``node``) of the sets that share as many signatures with any others as with one similar set.

    Only the signatures travel, in lists: half of each, which is enough within a shard of fixed
    size, with its set's name and that least number in one integer.  Equal halves of different
    signatures, or sets in the same slot, let a few more sets pass, but none is lost.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    shards = n_shingles // SHARD_SHINGLES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _different_sets(batches):
            signed, _, _, least = zip(*[_signatures(elements, shared.value) for elements in found.values()])
            owners = np.array([name % (1 << NAME_BITS) | min(n, 127) << NAME_BITS for name, n in zip(found, least)], np.int64)
            owners, signed = np.repeat(owners, [len(s) for s in signed]), np.concatenate(signed)
            shard = (signed % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            numbers, begins = np.unique(shard[order], return_index=True)
            bounds = pa.array(np.append(begins, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values[order])) for values in ((signed >> np.uint64(32)).astype(np.uint32).view(np.int32), owners)]
            yield pa.record_batch([pa.array(numbers), *lists], ["shard", "signatures", "owners"])

    def count(shard: pa.Table) -> pa.Table:
        signed, owners = (shard[c].combine_chunks().flatten().to_numpy() for c in ("signatures", "owners"))
        order = np.argsort(signed)
        order = order[_repeated(signed[order])]
        order = order[np.lexsort((owners[order], signed[order]))]
        signed, owners = signed[order], owners[order]
        # A copy of the same set, met by another task, is no company.
        other = np.append(True, (np.diff(signed) != 0) | (np.diff(owners) != 0))[: len(order)]
        signed, owners = signed[other], owners[other]
        found, times = np.unique(owners[_repeated(signed)], return_counts=True)
        return pa.table({"owner": found, "times": times})

    dealt = docs.select("text").mapInArrow(deal, "shard int, signatures array<int>, owners array<long>")
    counted = dealt.groupBy("shard").applyInArrow(count, "owner long, times long")
    slots = counted.groupBy(F.col("owner").bitwiseAND((1 << SLOT_BITS) - 1).alias("node")).agg(
        F.sum("times").alias("times"), F.min(F.shiftright("owner", NAME_BITS)).alias("least")
    )
    return slots.where("times >= least").select("node")


def signatures(docs: DataFrame, common: np.ndarray, wanted: DataFrame) -> DataFrame:
    """``signature, band, set_id, size, together`` of every different set in the slots ``wanted``, once for each task that meets it."""
    shared = docs.sparkSession.sparkContext.broadcast((common, _bitmap(wanted)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, bitmap = shared.value
        for found in _different_sets(batches, _marks(bitmap)):
            signed, together, bands, _ = zip(*[_signatures(elements, common) for elements in found.values()])
            times = [len(s) for s in signed]
            sizes = np.array([len(elements) for elements in found.values()], np.int32)
            columns = [np.concatenate(signed).view(np.int64), np.concatenate(bands), np.repeat([*found], times), np.repeat(sizes, times), np.concatenate(together)]
            yield pa.record_batch([pa.array(c) for c in columns], ["signature", "band", "set_id", "size", "together"])

    return docs.select("text").mapInArrow(sign, "signature long, band int, set_id long, size int, together int")


def meetings(members: DataFrame) -> DataFrame:
    """Every group that shares a signature with a group of smaller name, and the first group that has it.

    ``members`` has the columns of SHARED, GROUP.  Signatures pass in order, so a task holds no
    more than the first group of one of them.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*SHARED, *GROUP]
        seen = np.zeros((len(names), 0), np.int64)
        for batch in batches:
            columns = np.concatenate([seen, [batch[c].to_numpy() for c in names]], axis=1)
            signature, node = columns[0], columns[len(SHARED)]
            begins = np.append(True, signature[1:] != signature[:-1])
            first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            met = np.flatnonzero(~begins & np.append(True, node[1:] != node[:-1]))
            met = met[met >= seen.shape[1]]
            rows = (*columns[:, met], *columns[len(SHARED) :, first[met]])
            yield pa.record_batch([pa.array(c) for c in rows], [*names, *FIRST])
            seen = columns[:, [first[-1], len(first) - 1]]

    ordered = members.select(*[F.col(c).cast("long") for c in (*SHARED, *GROUP)])
    ordered = ordered.repartition("signature").sortWithinPartitions("signature", "node")
    return ordered.mapInArrow(meet, ", ".join(f"{c} long" for c in (*SHARED, *GROUP, *FIRST)))


def _sharing_enough(pairs: DataFrame, one_in: int = 1) -> DataFrame:
    """Pairs ``u, v`` of groups that share as many signatures of one band (``times``) as two similar sets must.

    That is all that come together, but for one for each shingle that differs.  With ``one_in``,
    that part of them is enough.
    """
    differ = f"(largest + first_largest) * {100 - SIMILARITY} div {100 + SIMILARITY}"
    near = f"100 * largest >= {SIMILARITY} * first_smallest AND 100 * first_largest >= {SIMILARITY} * smallest"
    needed = F.min(F.expr(f"greatest(together, first_together) - {differ}"))
    counted = pairs.where(near).groupBy("first", "node", "band").agg(needed.alias("needed"), F.sum("times").alias("times"))
    return counted.where(F.col("times") * one_in >= F.col("needed")).select(F.col("first").alias("u"), F.col("node").alias("v")).distinct()


def _members(met: DataFrame) -> DataFrame:
    """Both sides of every meeting."""
    first = F.struct(*[F.col(f).alias(g) for f, g in zip(FIRST, GROUP)])
    return met.select(*SHARED, F.explode(F.array(F.struct(*GROUP), first)).alias("group")).select(*SHARED, "group.*")


def _merged(met: DataFrame, links: DataFrame) -> DataFrame:
    """Members of shared signatures, linked groups taken as one: it is as small and as large as any set in it."""
    groups = connected_components(links).withColumnRenamed("node", "known")
    named = _members(met).join(groups, F.col("node") == F.col("known"), "left")
    return named.groupBy(*SHARED, F.coalesce("component", "node").alias("node")).agg(
        F.min("smallest").alias("smallest"), F.max("largest").alias("largest"), F.min("together").alias("together")
    )


def _promising(met: DataFrame) -> DataFrame:
    """Members that share as many signatures with any others as they would have to share with one similar set.

    A similar set is at most a third larger, which bounds in how many shingles it differs.
    """
    differ = F.expr(f"largest * {100 - SIMILARITY} div {SIMILARITY}")
    members = _members(met)
    counted = members.groupBy("node", "band").agg(F.count("*").alias("times"), F.min(F.col("together") - differ).alias("needed"))
    return members.join(counted.where("times >= needed").select("node", "band"), ["node", "band"]).distinct()


def _remaining_pairs(met: DataFrame) -> DataFrame:
    """Links between any groups under one signature that share enough.

    Signatures with the same groups are taken together before their pairs are listed.  Where a
    signature has more than PAIRED_GROUPS, all are linked with the first, whatever they share.
    """
    crowded = met.groupBy("signature").agg(F.count("*").alias("n")).where(F.col("n") >= PAIRED_GROUPS).select("signature")
    crowded = materialise(crowded, "crowded-signatures")
    stars = met.join(crowded, "signature", "left_semi").select(F.col("first").alias("u"), F.col("node").alias("v"))
    first = F.min(F.struct(*[F.col(f).alias(g) for f, g in zip(FIRST, GROUP)]))
    groups = F.concat(F.array(first), F.array_sort(F.collect_list(F.struct(*GROUP))))
    lists = met.join(crowded, "signature", "left_anti").groupBy(*SHARED).agg(groups.alias("groups"))
    alike = lists.groupBy("band", "groups").agg(F.count("*").alias("times"))
    paired = alike.select("band", "times", "groups", F.posexplode("groups").alias("place", "a")).select(
        "band", "times", "a", F.explode(F.slice("groups", F.col("place") + 2, F.lit(PAIRED_GROUPS))).alias("b")
    )
    columns = [F.col(f"a.{g}").alias(f) for f, g in zip(FIRST, GROUP)]
    return stars.unionByName(_sharing_enough(paired.select("band", "times", *columns, "b.*")))


def candidates(signed: DataFrame) -> DataFrame:
    """Links ``u, v`` that connect any two sets which may be similar.

    Near copies share most signatures with the first of them, so they are linked with it and
    merged, and texts that share too little with all others are left out.  Only then are pairs
    listed, so that no list grows with the square of a group.
    """
    members = signed.select(
        *SHARED, F.col("set_id").alias("node"), F.col("size").alias("smallest"), F.col("size").alias("largest"), "together"
    )
    found = []
    for _ in range(MERGING_ROUNDS):
        met = materialise(meetings(members), "shared-signatures")
        found.append(materialise(_sharing_enough(met.withColumn("times", F.lit(1)), MERGED_ONE_IN), "candidate-links"))
        members = _merged(met, found[-1])
    members = _promising(materialise(meetings(members), "shared-signatures"))
    found.append(_remaining_pairs(materialise(meetings(members), "shared-signatures")))
    return reduce(DataFrame.unionByName, found)


def _are_similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILARITY * (a + b - shared)


def _elements(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint64)


def cluster_links(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect the similar sets of each cluster (``node, component``), compared block by block.

    Every two blocks of a cluster meet in one task, which compares their sets and returns at
    most one link for each.
    """

    def compare(blocks: pa.Table) -> pa.Table:
        names = blocks["set_id"].to_numpy()
        elements = [_elements(e) for e in blocks["elements"]]
        sizes = np.array([len(e) for e in elements])
        begins = np.cumsum(sizes) - sizes
        distinct, numbered = np.unique(np.concatenate(elements), return_inverse=True)
        label = np.arange(len(names))
        for i in range(len(names) - 1):
            held = np.zeros(len(distinct), np.int32)
            held[numbered[begins[i] : begins[i] + sizes[i]]] = 1
            shared = np.add.reduceat(held[numbered[begins[i + 1] :]], begins[i + 1 :] - begins[i + 1])
            linked = np.flatnonzero(_are_similar(shared, sizes[i + 1 :], sizes[i])) + i + 1
            joined = np.unique(np.r_[label[i], label[linked]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        return pa.table({"u": names[label], "v": names})

    members = clusters.join(sets, clusters.node == sets.set_id).select("component", "set_id", "elements")
    cluster_blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own: Column = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = (
        members.join(cluster_blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_id", "elements")
    )
    return dealt.groupBy("component", "low", "high").applyInArrow(compare, "u long, v long").where("u != v")


def elements_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and packed ``elements`` of the sets whose ids are ``wanted``, and of few others.

    The tasks know the wanted sets by a bitmap of fixed size, so no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _different_sets(batches, _marks(shared.value)):
            packed = [elements.tobytes() for elements in found.values()]
            yield pa.record_batch({"set_id": pa.array(found.keys(), pa.int64()), "elements": pa.array(packed, pa.binary())})

    return docs.select("text").mapInArrow(pack, "set_id long, elements binary").dropDuplicates(["set_id"])


def similar_texts(docs: DataFrame) -> DataFrame:
    """Every text of ``doc_id, text`` with the group of similar texts that it belongs to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``: the smallest ``doc_id`` that
    links lead to, where a link joins texts whose sets of five-word shingles have a Jaccard
    similarity of at least 0.75.  A-Z count as a-z.  A text of fewer than five words has one
    shingle, all of it; null texts and texts without words are linked with nothing.  Rows
    with the same id are grouped each by its own text.  A text that only null ids have is
    compared with equal texts alone.
    """
    described = materialise(shingle_sets(docs), "shingle-sets")
    n_docs, n_shingles = described.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = common_shingles(docs, n_docs)
    signed = signatures(docs, common, accompanied_sets(docs, common, n_shingles))
    clusters = materialise(connected_components(candidates(signed)), "similar-clusters")
    sets = materialise(elements_of(docs, clusters.select("node")), "similar-sets")
    groups = connected_components(cluster_links(clusters, sets)).select(F.col("node").alias("set_id"), "component")
    grouped = described.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
