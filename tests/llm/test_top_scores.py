"""Best matches against a sort of all inner products."""

import math
import random

import pytest
from delaylake.llm import top_scores
from pyspark.sql import functions as F


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    for name, value in (("QUERY_BLOCK", 16), ("QUERY_CHUNK", 7), ("CANDIDATE_BLOCK", 50)):
        monkeypatch.setattr(top_scores, name, value)


def search(vectors, every=5, k=20):
    weighted = vectors.select("vec_id", top_scores.whole_weights("embedding").alias("weights"))
    return top_scores.top_scores(weighted, F.col("vec_id") % every == 0, k)


def expected(rows, every, k):
    whole = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, v in whole:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_matches_equal_a_full_sort(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 0.4)]) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.25, -0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(300, 420)]  # copies: only ids part them
    rows += [(420, None), (425, [0.1, None]), (430, [float("nan")] * 6), (435, [float("inf")] + [0.0] * 5)]
    rows += [(440, []), (445, [1.0]), (450, [0.5] * 9), (-5, [0.5] * 6), (None, [1.0] * 6)]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, search(vectors).collect())) == expected(rows, 5, 20)


def test_few_candidates_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>, query_id long"
    rows = [(0, [1.0], 1), (0, [1.0], 1), (3, [-1.0], 1), (7, [0.0], 1)]
    vectors = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, search(vectors).collect())) == sorted([(0, 1, 7, 0), (0, 2, 3, -4096)] * 2)
    assert search(vectors.where("vec_id = 0")).count() == search(vectors.limit(0)).count() == 0
