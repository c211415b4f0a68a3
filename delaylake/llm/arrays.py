"""Array expressions that Spark has no function for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All intermediate results of folding ``values`` with an associative ``combine``.

    ``start`` is its neutral element.  Folding block by block keeps long arrays from
    being copied once for each of their elements.
    """

    def fold(block: Column, first: Column) -> Column:
        grown = F.aggregate(block, F.array(first), lambda done, v: F.array_append(done, combine(F.element_at(done, -1), v)))
        return F.slice(grown, 2, F.greatest(F.size(grown) - 1, F.lit(0)))

    def blocks(array: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(array) - 1, F.lit(0)), F.lit(BLOCK))
        return F.transform(at, lambda i: F.slice(array, i + 1, BLOCK))

    folded = F.transform(blocks(values), lambda block: fold(block, start))
    return F.aggregate(
        folded,
        F.struct(F.array(F.array(start)).alias("blocks"), start.alias("last")),
        lambda done, block: F.struct(
            F.array_append(done.blocks, F.transform(block, lambda v: combine(done.last, v))).alias("blocks"),
            F.when(F.size(block) > 0, combine(done.last, F.try_element_at(block, F.lit(-1)))).otherwise(done.last).alias("last"),
        ),
        lambda done: F.flatten(F.slice(done.blocks, 2, F.greatest(F.size(done.blocks) - 1, F.lit(0)))),
    )
