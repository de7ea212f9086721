"""Mined negatives against all scores in a loop."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from schedkit.llm.hard_negatives import hard_negatives


def expected(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, label, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, label, v in rows
              if label is not None and v is not None and None not in v and np.isfinite(np.array(v, np.float64)).all()]
    out = []
    for i, label, anchor in usable:
        if not is_anchor(i):
            continue
        scores = sorted((-int(anchor @ v), j, other) for j, other, v in usable if len(v) == len(anchor))
        near = [(-s, j) for s, j, other in scores if other == label and j != i][:positives]
        for score, j in near:
            far = [(-s, k) for s, k, other in scores if other != label and 30 * score <= -100 * s <= 90 * score]
            out += [(i, j, rank, k, score, s) for rank, (s, k) in enumerate(far[:negatives], start=1)]
    return sorted(out)


def mined(spark, rows, is_anchor, **options):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, ranges string")
    return sorted(tuple(r) for r in hard_negatives(table, is_anchor, **options).collect())


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 40))
    labels = rng.integers(0, 6, 900)
    vectors = 0.7 * centres[labels] + rng.standard_normal((900, 40))
    # Coarse values make many equal scores.
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]


@pytest.mark.parametrize("options", [{}, {"anchors_at_once": 7, "vectors_at_once": 100}])
def test_equals_all_scores(spark, rows, options):
    want = expected(rows, lambda i: i % 30 == 0)
    assert len(want) > 500
    assert mined(spark, rows, F.col("vec_id") % 30 == 0, **options) == want


def test_odd_vectors(spark, rows):
    odd = [(1000, 1, None), (1001, None, rows[0][2]), (1002, 1, [1.0, None]), (1003, 1, [float("nan")] * 40), (1004, 2, [float("inf")] * 40),
           (1005, 1, []), (1006, 1, []), (1007, 2, []), (1008, 3, [1.0, 0.5]), (1009, 3, [1.0, 0.25]), (1010, 4, [0.5, 0.25]),
           (1011, 0, [0.0] * 40), (1012, 5, [3e4] * 40), (1013, 5, [2e4] * 40)]
    assert mined(spark, rows[:200] + odd, F.col("vec_id") >= 1000) == expected(rows[:200] + odd, lambda i: i >= 1000)


def test_repeated_vectors_count_once(spark, rows):
    assert mined(spark, rows[:100] * 2, F.col("vec_id") < 5) == expected(rows[:100], lambda i: i < 5)


def test_no_vectors(spark):
    assert mined(spark, [], F.col("vec_id") == 0) == []
