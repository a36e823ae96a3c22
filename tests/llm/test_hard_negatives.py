"""Hard negatives against scoring every pair, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from starsight.llm import hard_negatives
from starsight.llm.tables import stored

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def every_pair(rows, step, positives=5, negatives=3):
    known = [(i, label, v) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    vectors = [[math.floor(256 * float(np.float32(x))) for x in v] for _, _, v in known]
    out = []
    for j, (anchor, label, _) in enumerate(known):
        if anchor is None or anchor % step:
            continue
        scored = sorted(
            ((-sum(x * y for x, y in zip(vectors[j], v)), i is None, i or 0, own) for k, ((i, own, _), v) in enumerate(zip(known, vectors)) if k != j)
        )
        for s, missing, i, _ in [r for r in scored if r[3] == label][:positives]:
            fitting = [r for r in scored if r[3] != label and 50 * s >= 100 * r[0] >= 95 * s]
            out += [(anchor, None if missing else i, n, None if gone else other, -s, -t) for n, (t, gone, other, _) in enumerate(fitting[:negatives], 1)]
    return sorted(out, key=str)


def test_equals_scoring_every_pair(spark):
    pick = np.random.default_rng(5)
    # Tight clusters of very different lengths, in which two labels mix, and plain noise.
    centres = pick.normal(size=(12, 8)) * pick.choice([0.2, 1, 4], (12, 1))
    vectors = [*(centres[i % 12] + 0.05 * pick.normal(size=8) for i in range(360)), *pick.normal(size=(60, 8)), *[np.full(8, 0.5)] * 50]
    rows = [(i, v.tolist(), int(pick.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [
        (470, None, 1), (480, [], 1), (490, [0.5] * 8, None), (500, [float("nan")] * 8, 1), (510, [0.5, None], 1), (520, [float("-inf")], 1),
        (530, [0.0] * 8, 2), (540, [1.0, 2.0], 0), (None, [0.5] * 8, 0), (10, rows[10][1], rows[10][2]),
    ]
    rows += odd
    schema = "vec_id long, embedding array<float>, label int"
    table = stored(spark.createDataFrame(rows, schema).withColumn("rank", F.lit("x")).repartition(3), "vectors")
    want = every_pair(rows, 10)
    for options in ({}, {"block_anchors": 20, "bucket_rows": 40}):
        got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, **options).select(*COLUMNS).collect()
        assert sorted(map(tuple, got), key=str) == want
    assert len(want) > 100
    for none in (table.limit(0), table.where("vec_id = 7")):
        assert hard_negatives.mine(none, F.col("vec_id") % 10 == 0).count() == 0


def test_only_vectors_in_range_are_scored():
    pick = np.random.default_rng(8)
    unit = pick.normal(size=(30, 16))
    values = np.floor(256 * np.repeat(unit, 100, 0) + pick.normal(size=(3000, 16))).astype(np.float32)
    rows = np.arange(3000)
    table = hard_negatives.Vectors(rows, rows, rows % 3, values)
    anchors = table.part(0, 1)
    least = 0.995 * anchors.size[0] * table.size.max()
    near = table.values @ anchors.values[0] >= least
    search = hard_negatives.Search(anchors, np.zeros(1, int), np.array([least]), np.array([np.inf]), False, 3)
    most, chosen = search._in_range(table, np.array([least]), np.array([0]))
    assert not len(most) and len(chosen[0][1]) < 1000 and set(np.flatnonzero(near)) <= set(chosen[0][1])
