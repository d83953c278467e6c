"""Hard negatives against all scores computed at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import hard_negatives as H

RNG = np.random.default_rng(5)


def expected(rows, positives=5, negatives=5):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    whole = np.floor(256 * np.array([r[2] for r in rows], float)).astype(int)
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        others = [i for i in order if labels[i] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in others if 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:negatives]
            found |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fit)}
    return found


@pytest.mark.parametrize("slices", [(32_768, 8_192), (150, 17)])
def test_negatives_equal_brute_force(spark, monkeypatch, slices):
    monkeypatch.setattr(H, "SLICE_ROWS", slices[0])
    monkeypatch.setattr(H, "SLICE_ANCHORS", slices[1])
    centres = RNG.normal(size=(12, 20))
    rows = [(i, int(RNG.integers(4)), (centres[i % 12] + RNG.normal(size=20) * RNG.choice([0.01, 0.5])).round(3).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[7][2]) for i in range(9)]  # ties
    odd = [
        (700, None, [1.0] * 20), (710, 1, None), (720, 1, [float("nan")] * 20), (730, 1, [None] * 20), (None, 1, [1.0] * 20),
        (740, 1, [float("inf")] * 20), (750, 1, [1.0, 2.0]), (10, 9, [5.0] * 20),  # another length; a repeated id with a greater label
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, score int").repartition(3)
    found = H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found}) > 500
    assert {tuple(r) for r in found} == expected(rows)


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0]), (3, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert H.hard_negatives(table, F.col("vec_id") == 2).collect() == []
    assert H.hard_negatives(table.limit(0), F.col("vec_id") == 2).collect() == []
