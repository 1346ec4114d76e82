import math
import random

import numpy as np
from pyspark.sql import functions as F

from referlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, block string, windows string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "id", "block", None) for r in rows], SCHEMA)


def plain_negatives(rows, step):
    """Every anchor against every row, as the definition reads."""
    usable = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        usable[i] = min(usable.get(i, own), own)
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % step:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v, strict=False)) for i, (_, v) in usable.items()}
        ranked = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != anchor and usable[i][0] == label][:5]:
            fits = [i for i in ranked if usable[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:10])]
    return sorted(found)


def mined(spark, rows, step):
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table(spark, rows), F.col("vec_id") % step == 0).collect()))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 9)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(400):
        vector = [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]
        rows.append((i, rng.randrange(3), vector if i % 3 else rows[0][2] if rows else vector))  # a third are copies
    odd = [None, float("nan"), float("inf")]
    rows += [(900 + i, 1, [x, *[0.1] * 7]) for i, x in enumerate(odd)]
    rows += [(910, None, rows[1][2]), (911, 1, None), (None, 1, rows[1][2]), (912, 1, []), (920, 2, [0.0] * 8), (930, 0, [0.5])]
    rows += [rows[10], rows[20], (30, 2, rows[31][2]), (940, 1, [3e3] * 8), (950, 2, [-3e3] * 8)]
    want = plain_negatives(rows, 10)
    assert len(want) > 500
    assert mined(spark, rows, 10) == want


def test_few_rows(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(1, 1, [1.0])], 1) == []
    assert mined(spark, [(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.5])], 1) == [
        (1, 2, 1, 3, 65536, 32768), (2, 1, 1, 3, 65536, 32768)]


def test_bounds_hold_and_leave_out_far_rows():
    rng = np.random.default_rng(4)
    rows = np.round(np.concatenate([rng.normal(c, 2, (320, 6)) for c in rng.normal(0, 90, (6, 6))]))
    anchors, references = rows[::40] + 1, rows[::120]
    norms = [np.linalg.norm(v, axis=1) for v in (anchors, rows)]
    starts = np.arange(0, len(rows), hard_negatives.RUN)
    low, high = hard_negatives._score_bounds(
        hard_negatives._angles(anchors, references), norms[0], hard_negatives._angles(rows, references), norms[1], starts)
    scores = anchors @ rows.T
    assert (np.minimum.reduceat(scores, starts, axis=1) >= low).all()
    assert (np.maximum.reduceat(scores, starts, axis=1) <= high).all()
    near_best = high >= scores.max(axis=1)[:, None] * 0.9
    assert near_best.mean() < 0.5
