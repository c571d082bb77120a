"""Hard negatives against a plain search over all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from regimelens.llm import hard_negatives


def plain_search(rows, anchors, positives=5, negatives=3):
    usable = {i: (label, [math.floor(256 * c) for c in v]) for i, v, label in rows
              if label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = set()
    for a in anchors & usable.keys():
        label, x = usable[a]
        scored = sorted((-sum(p * q for p, q in zip(x, v)), i, other) for i, (other, v) in usable.items()
                        if i != a and len(v) == len(x))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-n, j) for n, j, other in scored if other != label and 50 * -p <= -100 * n <= 95 * -p]
            out |= {(a, i, rank, j, -p, n) for rank, (n, j) in enumerate(fits[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    centers = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centers)], rng.randrange(4)) for i in range(600)]
    # Made-up odd rows: copies of one vector, ties, nulls, zeros, other lengths, huge components.
    rows += [(600 + i, rows[0][1], i % 2) for i in range(80)] + [(700 + i, [0.01, -0.01] * 4, 1) for i in range(10)]
    odd = [None, [None] * 8, [1.0] * 7 + [float("nan")], [float("inf")] * 8, [0.0] * 8, [], [], [1.0, 2.0], [2.0, 1.0],
           [2.0, 1.5], [1e5] * 8, [9e4] * 8, [8e4] * 8]
    return rows + [(800 + i, v, i % 2) for i, v in enumerate(odd)] + [(900, rows[0][1], None)]


@pytest.mark.parametrize("block", [100, 16_384])
def test_equal_to_a_plain_search(spark, rows, monkeypatch, block):
    for name, size in (("ANCHOR_ROWS", block), ("CANDIDATE_ROWS", block), ("CLUSTER_ROWS", 10), ("STEP_ROWS", 32)):
        monkeypatch.setattr(hard_negatives, name, size)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows],
                               "vec_id long, embedding array<double>, label int, anchor string, dim int")
    found = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 3 == 0).collect()]
    expected = plain_search(rows, {r[0] for r in rows if r[0] % 3 == 0})
    assert len(found) == len(set(found)) and set(found) == expected


def test_no_rows_and_no_anchors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_walks_end_before_the_lists_do(spark, monkeypatch):
    """Anchors of one tight cluster don't score candidates that point elsewhere."""
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(1)
    near = rng.normal(size=(50, 8)) * 2 + [400, 0, 0, 0, 0, 0, 0, 0]
    far = rng.normal(size=(5_000, 8)) * 2 - [400, 0, 0, 0, 0, 0, 0, 0]
    vectors = np.concatenate((near, far)).astype(int)
    block = pd.DataFrame({"id": range(len(vectors)), "label": 0, "vector": list(vectors)})
    steps = []
    first = hard_negatives._first
    monkeypatch.setattr(hard_negatives, "_first", lambda *a: steps.append(1) or first(*a))
    n = 20
    hard_negatives._walk(block[:n], block, np.arange(n), np.full(n, -10**9), np.full(n, 10**9), 5, same_label=True)
    assert len(steps) == 1
