"""Hard negatives against a plain search of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from soundgrid.llm.hard_negatives import mine_hard_negatives, scan

SCHEMA = "vec_id long, embedding array<float>, label int, place int, score string"


def plain_negatives(rows, every, positives=5, negatives=10):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows if v and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, v, label in rows:
        if anchor % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor and len(w) == len(v))
            for best, positive, _ in [x for x in scores if x[2] == label][:positives]:
                window = [x for x in scores if x[2] != label and 30 * -best <= 100 * -x[0] <= 90 * -best]
                found |= {(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(window[:negatives], 1)}
    return found


def mined(spark, rows, every):
    frame = spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % every == 0).collect()]


def test_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.15, (400, 24)).astype(np.float32)
    vectors[300:350] = vectors[:50]  # ties
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (410, [], 1), (420, [float("nan")] * 24, 2), (430, [None] * 24, 2), (440, vectors[1].tolist(), None), (450, [0.5] * 3, 1), (451, [0.4] * 3, 1), (452, [0.3] * 3, 2), (460, [0.0] * 24, 0)]
    found = mined(spark, rows, 10)
    assert len(found) == len(set(found)) > 500
    assert set(found) == plain_negatives(rows, 10)


def test_no_rows(spark):
    assert mined(spark, [], 10) == []
    assert mined(spark, [(10, [1.0, 2.0], 1)], 10) == []


def test_scans_leave_rows_out_early():
    rng = np.random.default_rng(6)
    columns, anchor, left = rng.integers(-9, 9, (32, 500)).astype(float), rng.integers(-99, 99, 32).astype(float), []

    def wanted(low, high):
        left.append(len(low))
        return high >= 2500

    rows, score = scan(columns, np.stack([columns.min(axis=1), columns.max(axis=1)]), anchor, np.arange(500), wanted)
    exact = anchor @ columns
    assert rows.tolist() == np.flatnonzero(exact >= 2500).tolist() and score.tolist() == exact[rows].tolist()
    assert left[-1] < 500
