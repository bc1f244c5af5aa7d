"""Exact top-k search against scoring every pair in plain Python; all vectors are made up for the tests."""

import math

import numpy as np
import pytest

from wardcast.llm import top_k

SCHEMA = "vec_id bigint, embedding array<float>, score string, block int"


def brute_force(rows, asks, k, scale=64):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, q in {(i, tuple(q)) for i, q in whole if asks(i)}:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i and len(v) == len(q))
        found += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:k], 1)]
    return sorted(found)


def answer(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in top_k.top_k(table, "vec_id % 5 = 0", **options).collect())


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    """Groups of the two sides must meet in every partition, not only where all share one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("options", [{"k": 7}, {"k": 3, "block": 40, "lot": 9}, {"k": 500}])
def test_equals_brute_force_with_ties_and_repeats(spark, options):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 8)) * 0.1).round(2)  # rounded, so that scores tie
    vectors[50:90] = vectors[3]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    assert answer(spark, rows, **options) == brute_force(rows, lambda i: i % 5 == 0, options["k"])


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.0, 0.0]), (2, None), (5, []), (10, [None, 1.0]), (15, [float("nan"), 1.0]), (20, [float("inf"), 1.0]),
            (25, [0.0, 0.0]), (3, [-0.01, 0.3]), (4, [1.0, 2.0, 3.0]), (30, [0.1, 0.2, 0.3]), (None, [1.0, 1.0]), (35, [1.0] * 4)]
    assert answer(spark, rows) == brute_force(rows, lambda i: i % 5 == 0, 20)
    assert answer(spark, [(0, None)]) == []


def test_scores_beyond_a_bigint_are_clipped(spark):
    rows = [(0, [1e20, 1.0]), (1, [1e20, 1.0]), (2, [-1e20, 1.0]), (3, [0.0, 1.0])]
    assert answer(spark, rows) == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 4096), (0, 3, 2, -(2**63))]


def test_the_search_stops_on_proof_before_the_last_segment():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, size=(2000, 16))
    vectors[:5] = 40
    index, query = top_k.ImpactIndex(vectors), np.full((1, 16), 40)
    possible = index.candidates(query, 5)[0]
    scores = vectors @ query[0]
    assert set(np.argsort(-scores)[:5]) <= set(possible.tolist()) and len(possible) < 40
