"""Hard-negative mining against all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import mine_hard_negatives

ROWS = "id long, label int, vector array<float>, anchor string"


def every_score(rows: list[tuple], step: int) -> set[tuple]:
    """Hard negatives by scoring all pairs."""
    width = max(len(r[2]) for r in rows)
    whole = {i: (label, np.floor(256 * np.float32([*v, *[0] * (width - len(v))]).astype(float)).astype(int)) for i, label, v in rows}
    out = set()
    for a, (label, vector) in whole.items():
        if a % step:
            continue
        scored = sorted((-int(vector @ v), i, kind == label) for i, (kind, v) in whole.items() if i != a)
        for best, p, _ in [x for x in scored if x[2]][:5]:
            fit = [x for x in scored if not x[2] and 30 * -best <= 100 * -x[0] <= 90 * -best][:10]
            out |= {(a, p, rank, i, -best, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("wave", [hard_negatives.WAVE_ANCHORS, 7])
def test_same_as_scoring_all_pairs(spark, monkeypatch, wave):
    monkeypatch.setattr(hard_negatives, "WAVE_ANCHORS", wave)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 5)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) / 2).tolist()) for i in range(600)]
    # Ties, zeros, a short vector and one label that only one row has.
    rows += [(600 + i, i % 3, [0.5] * 8) for i in range(60)] + [(700, 1, [0.0] * 8), (710, 2, [1.0]), (720, 9, [0.3] * 8)]
    odd = [(0, 5, [9.0] * 8), (730, None, [1.0] * 8), (740, 1, None), (750, 1, [1.0, None]), (760, 1, [float("nan")] * 8),
           (770, 1, [float("inf")] * 8), (None, 1, [1.0] * 8), rows[10], rows[10]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], ROWS).repartition(3)
    got = {tuple(r) for r in mine_hard_negatives(frame, F.col("id") % 10 == 0).collect()}
    assert got == every_score(rows, 10) and got


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "x")], ROWS)
    assert mine_hard_negatives(one, F.lit(False)).count() == mine_hard_negatives(one, F.lit(True)).count() == 0
