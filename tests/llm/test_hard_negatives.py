"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows: list[tuple]) -> list[tuple]:
    whole = {}
    for key, label, vector, _ in rows:
        if key is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
        whole[key] = min(whole.get(key, row), row)
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % 5:
            continue
        product = {k: sum(a * b for a, b in zip(vector, v)) for k, (_, v) in whole.items() if k != anchor}
        ranked = sorted(product, key=lambda k: (-product[k], k))
        for positive in [k for k in ranked if whole[k][0] == label][:5]:
            p = product[positive]
            fits = [k for k in ranked if whole[k][0] != label and 50 * p <= 100 * product[k] <= 95 * p][:3]
            found += [(anchor, positive, n, k, p, product[k]) for n, k in enumerate(fits, 1)]
    return found


def test_same_as_comparing_all_rows(spark, monkeypatch):
    for name, value in {"SLAB_VALUES": 800, "TILE_VALUES": 400, "BLOCK_VALUES": 80, "LEAF_ROWS": 10}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    pick = random.Random(3)
    rows = [(i, pick.randrange(4), [pick.gauss(0.2, 0.5) for _ in range(8)], "x") for i in range(300)]
    rows += [(i, i % 3, [0.5] * 8, "x") for i in range(300, 360)]  # one very common vector, so many ties
    rows += [rows[10], (20, 3, [0.1] * 8, "x"), (None, 1, [1.0] * 8, "x"), (400, None, [1.0] * 8, "x"), (401, 1, None, "x")]
    rows += [(402, 1, [float("nan")] * 8, "x"), (403, 1, [float("inf")] + [0.0] * 7, "x"), (404, 1, [None] + [0.0] * 7, "x")]
    rows += [(405, 2, [1.0, 1.0], "x"), (410, 2, [], None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain(rows))


def test_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0


def test_boxes_outside_the_window_are_not_scored():
    vectors = np.vstack([np.full((512, 4), x) for x in (1.0, 5.0, 10.0, 50.0)])
    ids, labels = np.arange(2048), np.zeros(2048, int)
    query = np.ones((1, 4))
    best = np.full((1, 3), -np.inf), np.zeros((1, 3), np.int64)
    block = hard_negatives.Queries(np.array([-1]), np.array([1]), np.array([15.0]), np.array([45.0]), query, False, *best)
    assert hard_negatives.visit(block, ids, labels, vectors) == 512
    assert block.ids.tolist() == [[1024, 1025, 1026]]
