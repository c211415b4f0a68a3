"""Near-duplicate vectors against a comparison of every pair."""

import numpy as np

from delaylake.llm.similar_vectors import audited_recall, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, component int"


def expected(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    for i, j in zip(*np.nonzero(linked)):
        label[label == max(label[i], label[j])] = min(label[i], label[j])
    return {i: (int(linked[i].sum()), int(label[i])) for i in range(len(vectors))}


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 24))
    crowd = centres[0] + 0.08 * rng.standard_normal((150, 24))
    groups = np.repeat(centres[1:], 5, axis=0) + 0.15 * rng.standard_normal((295, 24))
    vectors = np.concatenate([crowd, groups, rng.standard_normal((300, 24))]).astype(np.float32)
    vectors = vectors[rng.permutation(len(vectors))]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    truth = expected(vectors.astype(np.float64))
    assert found.keys() == truth.keys()
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in truth.values())
    assert all(found[i][0] <= truth[i][0] for i in truth)
    assert np.mean([found[i] == truth[i] for i in truth]) > 0.98


def test_crowds_of_copies_are_linked_with_each_other(spark):
    """Every vector has more near copies than its list has places, and further links beyond them."""
    rng = np.random.default_rng(3)
    first, second = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
    other = 0.96 * first + np.sqrt(1 - 0.96**2) * second
    near = [centre + 1e-4 * rng.standard_normal((40, 24)) for centre in (first, other)]
    vectors = np.concatenate([np.repeat([first, other], 30, axis=0), *near, rng.standard_normal((200, 24))]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(vectors.astype(np.float64))


def test_audit_sees_lost_links_however_rare(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24))
    vectors[1] = vectors[0] + 1e-3
    rows = [(i, (v / np.linalg.norm(v)).tolist(), i) for i, v in enumerate(vectors)]
    apart = spark.createDataFrame(rows, "node long, unit array<double>, component long")
    assert audited_recall(apart) == 0
    assert audited_recall(apart.replace(1, 0, "component")) == 1


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [float("nan"), 1.0], 0)]
    rows += [(6, [None, 1.0], 0), (7, [float("inf"), 1.0], 0), (8, [], 0), (9, [0.0, 1.0], 0)]
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)] + [(i, 0, i, True) for i in range(3, 10)]
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
