"""Near-duplicate vectors against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from laborlens.llm import near_vectors
from laborlens.llm.near_vectors import StepHash, similar_vectors, unit_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


def plain_groups(ids, vectors, threshold):
    """Links of each id and the smallest id of its group."""
    unit = unit_vectors(np.array(vectors, np.float32))
    near = unit @ unit.T >= threshold
    group = np.array(ids)
    while True:
        smallest = np.where(near, group[None, :], group.max()).min(axis=1)
        if (smallest == group).all():
            return near.sum(axis=1) - 1, group
        group = smallest


@pytest.mark.parametrize("block", [8, 2048])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [*rng.standard_normal((100, 16)), *(c + 0.05 * rng.standard_normal(16) for c in centres for _ in range(9)), *[centres[0]] * 20, 3 * centres[0]]
    ids = [int(i) for i in rng.permutation(len(vectors)) + 5]
    df = spark.createDataFrame([(i, [float(x) for x in v], "clash") for i, v in zip(ids, vectors)], SCHEMA)
    rows = {r["vec_id"]: r for r in similar_vectors(df, 0.95, recall=0.999999).collect()}
    links, groups = plain_groups(ids, vectors, 0.95)
    assert [(rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) for i in ids] == [(n, g, g == i) for i, n, g in zip(ids, links, groups)]


def test_vectors_without_direction_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [1.0, 0.0], [1.0, 0.0, 0.0]]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)] + [(i + 20, v, None) for i, v in enumerate(vectors[:6])], SCHEMA)
    assert all((r["n_links"], r["component_id"], r["kept"]) == (0, r["vec_id"], True) for r in similar_vectors(df).collect())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [1.0, 2.0], None), (2, [1e30, 2e30], None)], SCHEMA)
    found = sorted(tuple(r) for r in similar_vectors(df).collect() if r["vec_id"])
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert [tuple(r) for r in similar_vectors(df.where("vec_id is null")).collect()] == [(None, 0, None, True)]
    assert similar_vectors(df.limit(0)).count() == 0


def test_recall_at_the_threshold():
    rng = np.random.default_rng(4)
    hashes = StepHash.for_recall(10_000, 0.95, 0.9)
    a = unit_vectors(rng.standard_normal((4000, 64)))
    side = rng.standard_normal((4000, 64))
    side = unit_vectors(side - (side * a).sum(axis=1, keepdims=True) * a)
    found = (hashes(a) == hashes(0.95 * a + np.sqrt(1 - 0.95**2) * side)).any(axis=1).mean()
    assert found > 0.88
    assert (hashes(a) == hashes(side)).mean() < 0.02
