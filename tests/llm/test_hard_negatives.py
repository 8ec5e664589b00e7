"""Integer matrix products and hard negatives against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanpanel.llm import hard_negatives as h
from loanpanel.llm.strassen import inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int, rank int, chosen int"


@pytest.mark.parametrize("shape", [(0, 5, 3), (1, 1, 1), (33, 33, 33), (70, 64, 131), (129, 300, 67)])
def test_inner_products_are_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(sum(shape))
    a, b = rng.integers(-(2**27), 2**27, (m, k)), rng.integers(-(2**27), 2**27, (n, k))
    want = a.astype(object) @ b.astype(object).T if m else np.zeros((m, n))
    assert (inner_products(a, b) == want).all()


def plainly(rows, is_anchor, positives, negatives, low, high):
    usable = [(i, y, [math.floor(256 * x) for x in v]) for i, v, y in rows if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, y, v in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, u)), j, z) for j, z, u in usable if j != i)
        for s, j, _ in [x for x in scored if x[2] == y][:positives]:
            fits = [x for x in scored if x[2] != y and -low * s <= -100 * x[0] <= -high * s]
            out += [(i, j, r + 1, n, -s, -t) for r, (t, n, _) in enumerate(fits[:negatives])]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(h, "TILE", (7, 64))
    rng = random.Random(5)
    common = [rng.gauss(0, 1) for _ in range(40)]
    rows = []
    for i in range(700):
        label = 0 if rng.random() < 0.4 else rng.randrange(1, 6)
        v = common if rng.random() < 0.2 else [c + rng.gauss(0, 1.5) for c in common]
        rows.append((i - 20, [float(np.float32(x)) for x in v], label))
    rows[30] = (10, None, 1)
    rows[31] = (11, [math.nan] * 40, 1)
    rows[40] = (20, [math.inf] + [0.0] * 39, 1)
    rows[41] = (21, [None] + [0.0] * 39, 2)
    rows[50] = (30, rows[50][1][:9], 2)  # a shorter vector
    rows[51] = (31, [], 2)
    rows[60] = (40, rows[60][1], None)
    rows.append((None, rows[0][1], 1))
    table = spark.createDataFrame([(i, v, y, "x", 1, 2, 3) for i, v, y in rows], SCHEMA).repartition(5)
    got = h.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 4, 3, (40, 90))
    want = plainly(rows, lambda i: i % 10 == 0, 4, 3, 40, 90)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300
    assert h.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert h.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_repeated_ids_never_stand_for_each_other(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2), (2, [0.75, 0.0], 2), (3, [0.4, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = h.mine_hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]


def test_sample_matches_all_pairs(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.label is not None and r.vec_id % 7 == 0 else r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    got = sorted(map(tuple, h.hard_negatives(spark, root).collect()))
    assert got == plainly(rows, lambda i: i % 50 == 0, 5, 3, 50, 95) and got
