"""Near-duplicate embeddings, found by refining a neighbour graph (NN-descent).

Dong, Moses and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (WWW 2011): a neighbour of a neighbour is probably a neighbour.  The graph starts
from vectors that lie next to each other in a few random orders.  Each round joins every
vector's neighbours with each other and keeps the best, until an audit against all vectors
finds enough of the true links.  Equal vectors count as one.  A list has places of its own for
other groups, one for each, so a crowd of near duplicates never hides a group that it is linked
to.  In the end the vectors of every group are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.components import connected_components
from delaylake.functions.lineage import materialise

LEAST_COSINE = 0.95
NEIGHBOURS = 10
ORDERS = 4
LEAF_VECTORS = 128
#: The audit compares so many vectors at a time with all others, until enough of them have links.
AUDITED = 1024
ENOUGH_LINKED = 200
#: It ends without enough after this share of a large table, or after so many blocks of a small one.
AUDITED_SHARE, LEAST_BLOCKS = 0.05, 16
LEAST_RECALL = 0.98
MAX_ROUNDS = 12
BLOCK_VECTORS = 2000
EDGES = "u long, v long, cosine double"


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, unit, a, b``: each usable row's vector at length 1 in double precision, and two hashes of it."""
    numbers = F.col("embedding").cast("array<double>")
    usable = embeddings.select("vec_id", numbers.alias("x")).where("size(x) > 0 AND forall(x, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity'))")
    # Dividing by the largest component first keeps squares in range.
    scaled = usable.withColumn("top", F.array_max(F.transform("x", F.abs))).where("top > 0").withColumn("x", F.expr("transform(x, v -> v / top)"))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    units = scaled.withColumn("length", length).select("vec_id", F.expr("transform(x, v -> v / length)").alias("unit"))
    return units.select("vec_id", "unit", F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b"))


def different_vectors(units: DataFrame) -> DataFrame:
    """``node, unit, a, b, n_rows, first_id``: a number for each different vector, its rows and their smallest ``vec_id``."""
    once = units.groupBy("a", "b").agg(F.first("unit").alias("unit"), F.count("*").alias("n_rows"), F.min("vec_id").alias("first_id"))
    return once.select(F.monotonically_increasing_id().alias("node"), "unit", "a", "b", "n_rows", "first_id")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(array.offsets.to_numpy())
    flat = array.flatten().to_numpy()
    if not len(lengths):
        return np.zeros((0, 0))
    if (lengths == lengths[0]).all():
        return flat.reshape(len(lengths), -1)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
    return matrix


def _best_pairs(nodes: np.ndarray, vectors: np.ndarray, groups: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each of a few vectors with the nearest others of its group, and with the nearest one of each of the nearest other groups."""
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    most = min(most, len(nodes) - 1)
    if not most:
        return nodes[:0], nodes[:0], cosine[0, :0]
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0])
    choices = [cosine]
    if len(starts) < len(nodes):
        best = np.empty_like(cosine)
        best[:, order] = np.repeat(np.maximum.reduceat(cosine[:, order], starts, axis=1), np.diff(np.r_[starts, len(nodes)]), axis=1)
        own = groups[:, None] == groups
        choices = [np.where(own, cosine, -2), np.where(~own & (cosine == best), cosine, -2)]
    pairs = []
    for choice in choices:
        near = np.argpartition(-choice, most - 1, axis=1)[:, :most]
        found = np.take_along_axis(choice, near, 1)
        row, place = np.nonzero(found > -1.5)
        pairs.append((nodes[row], nodes[near[row, place]], found[row, place]))
    return tuple(np.concatenate(column) for column in zip(*pairs))


def _edges(parts: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*parts)], ["u", "v", "cosine"])


def first_neighbours(units: DataFrame, seed: int) -> DataFrame:
    """Edges between vectors that are close in one random order.

    The order sorts by the sides of random planes on which a vector lies.  Tasks cut it into
    leaves of fixed size, so no group of similar vectors can grow too large for one.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["unit"])
            planes = np.random.default_rng(seed).standard_normal((4096, 16))[: vectors.shape[1]]
            sides = vectors[:, : len(planes)] @ planes
            code = (sides[:, :12] > 0) @ (1 << np.arange(12)) + 1 / (1 + np.exp(-sides[:, 12]))
            yield pa.record_batch([batch["node"], batch["unit"], batch["component"], pa.array(code, pa.float64())], ["node", "unit", "component", "place"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, vectors, groups = batch["node"].to_numpy(), _matrix(batch["unit"]), batch["component"].to_numpy()
            leaves = [slice(i, i + LEAF_VECTORS) for i in range(0, len(nodes), LEAF_VECTORS)]
            if leaves:
                yield _edges([_best_pairs(nodes[leaf], vectors[leaf], groups[leaf], NEIGHBOURS) for leaf in leaves])

    placed = units.select("node", "unit", "component").mapInArrow(place, "node long, unit array<double>, component long, place double")
    return placed.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(link, EDGES)


def nearest(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The list of every vector, from edges of either direction: ``u, v, cosine, u_group, v_group``.

    It holds the best ``NEIGHBOURS`` of the vector's own group, and the best one of each of as
    many other groups.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"), "cosine"))
    once = both.groupBy("u", "v").agg(F.max("cosine").alias("cosine"))
    for end in ("u", "v"):
        once = once.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end)
    own, nearest_first = F.col("u_group") == F.col("v_group"), [F.desc("cosine"), "v"]
    in_group = F.row_number().over(Window.partitionBy("u", "v_group").orderBy(*nearest_first))
    chosen = once.withColumn("own", own).withColumn("place", in_group).where(F.col("own") | (F.col("place") == 1))
    best = F.row_number().over(Window.partitionBy("u", "own").orderBy(*nearest_first))
    return chosen.withColumn("place", best).where(F.col("place") <= NEIGHBOURS).select("u", "v", "cosine", "u_group", "v_group")


def neighbours_of_neighbours(graph: DataFrame, units: DataFrame) -> DataFrame:
    """Edges between the neighbours of every vector, the best few for each of them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in [*batches, None]:
            table = pa.Table.from_batches([b for b in (kept, batch) if b is not None]).combine_chunks() if kept or batch else None
            if not table:
                return
            centre, nodes, vectors, groups = table["u"].to_numpy(), table["v"].to_numpy(), _matrix(table["unit"]), table["v_group"].to_numpy()
            starts = np.flatnonzero(np.r_[True, centre[1:] != centre[:-1]])
            ends = np.r_[starts[1:], len(centre)]
            if batch is not None:  # the last list may go on in the next batch
                kept = table.slice(int(starts[-1])).to_batches()[0]
                starts, ends = starts[:-1], ends[:-1]
            if len(starts):
                yield _edges([_best_pairs(nodes[a:b], vectors[a:b], groups[a:b], 3) for a, b in zip(starts, ends)])

    members = units.select(F.col("node").alias("v"), "unit", F.col("component").alias("v_group"))
    lists = graph.select("u", "v").join(members, "v").select("u", "v", "unit", "v_group")
    return lists.repartition("u").sortWithinPartitions("u").mapInArrow(join, EDGES)


def audited_recall(units: DataFrame) -> float:
    """The share of its true links that ``component`` keeps together, on average over a sample of linked vectors.

    ``units`` has ``node, unit, component``.  The sample grows until enough of it has links.
    """
    slices = ceil(units.count() / AUDITED)
    part = F.pmod(F.xxhash64("node"), F.lit(max(slices, 1)))
    shares: list[float] = []
    for i in range(min(slices, max(LEAST_BLOCKS, ceil(slices * AUDITED_SHARE)))):
        sample = units.where(part == i).select("node", "unit", "component").toArrow()
        if not len(sample):
            continue
        shared = units.sparkSession.sparkContext.broadcast((sample["node"].to_numpy(), _matrix(sample["unit"]), sample["component"].to_numpy()))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            nodes, vectors, groups = shared.value
            true, kept = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
            for batch in batches:
                if len(batch):
                    linked = (_matrix(batch["unit"]) @ vectors.T >= LEAST_COSINE) & (batch["node"].to_numpy()[:, None] != nodes)
                    true += linked.sum(0)
                    kept += (linked & (batch["component"].to_numpy()[:, None] == groups)).sum(0)
            some = true > 0
            yield pa.record_batch({"node": pa.array(nodes[some]), "true": pa.array(true[some]), "kept": pa.array(kept[some])})

        compared = units.select("node", "unit", "component").mapInArrow(compare, "node long, true long, kept long")
        shares += [r.share for r in compared.groupBy("node").agg((F.sum("kept") / F.sum("true")).alias("share")).collect()]
        shared.destroy()
        if len(shares) >= ENOUGH_LINKED:
            break
    return sum(shares) / len(shares) if shares else 1.0


def linked_groups(vectors: DataFrame) -> DataFrame:
    """``node, component`` of every vector of ``node, unit``: vectors that links lead to share a component."""
    groups = vectors.select("node", F.col("node").alias("component"))
    units, graph = vectors.select("node", "unit", F.col("node").alias("component")), None
    for round_no in range(MAX_ROUNDS):
        # New orders in every round: groups that have just formed take fewer places in them.
        found = [first_neighbours(units, round_no * ORDERS + i) for i in range(ORDERS)]
        if graph:
            found += [graph.select("u", "v", "cosine"), neighbours_of_neighbours(graph, units)]
        graph = materialise(nearest(reduce(DataFrame.unionByName, found), groups), "neighbours")
        links = graph.where((F.col("cosine") >= LEAST_COSINE) & (F.col("u_group") != F.col("v_group")))
        if not links.isEmpty():
            joined = connected_components(links.select(F.col("u_group").alias("u"), F.col("v_group").alias("v")).distinct())
            joined = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
            groups = materialise(groups.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component")), "vector-groups")
            units = vectors.select("node", "unit").join(groups, "node")
        elif round_no and audited_recall(units) >= LEAST_RECALL:
            return groups
    if audited_recall(units) < LEAST_RECALL:
        raise RuntimeError(f"less than {LEAST_RECALL:.0%} of the audited links found in {MAX_ROUNDS} rounds")
    return groups


def count_links(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """``node, n_others``: rows of the other near duplicates of a vector in its component, counted block by block."""

    def compare(block: pa.Table) -> pa.Table:
        nodes, vectors, own = block["node"].to_numpy(), _matrix(block["unit"]), block["own"].to_numpy()
        rows = block["n_rows"].to_numpy()
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        first, second = own == low, own == high
        linked = vectors[first] @ vectors[second].T >= LEAST_COSINE
        if low == high:
            np.fill_diagonal(linked, False)
            return pa.table({"node": nodes, "n": linked @ rows})
        return pa.table({"node": np.r_[nodes[first], nodes[second]], "n": np.r_[linked @ rows[second], rows[first] @ linked]})

    sizes = groups.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    blocks = sizes.select("component", F.ceil(F.col("size") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = (
        groups.join(blocks, "component")
        .join(vectors.select("node", "unit", "n_rows"), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "unit", "n_rows")
    )
    counted = dealt.groupBy("component", "low", "high").applyInArrow(compare, "node long, n long")
    return counted.groupBy("node").agg(F.sum("n").alias("n_others"))


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """Every row of ``vec_id, embedding`` with its near duplicates: cosine of at least 0.95.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` that links lead to) and ``kept`` (is it that one).  Vectors that are null,
    empty or zero, or hold a null or non-finite component, are linked with nothing.  Repeated
    rows are linked with each other.  An empty table stays empty.
    """
    units = unit_vectors(embeddings)
    vectors = materialise(different_vectors(units), "different-vectors")
    groups = linked_groups(vectors)
    known = vectors.select("node", "a", "b", "n_rows", "first_id").join(groups, "node").join(count_links(groups, vectors), "node", "left")
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Equal vectors are linked with each other, too.
    n_links = F.coalesce("n_others", F.lit(0)) + F.col("n_rows") - 1
    known = materialise(known.join(smallest, "component").select("a", "b", n_links.alias("n_links"), "component_id"), "vector-links")
    linked = units.select("vec_id", "a", "b").join(known, ["a", "b"]).select("vec_id", "n_links", "component_id")
    # A repeated id has one row for each of its vectors; unusable rows are what remains.
    unusable = embeddings.select("vec_id").exceptAll(units.select("vec_id")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(unusable).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
