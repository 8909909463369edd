"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.llm import negatives


def plain_negatives(rows, is_anchor, positives, count, low, high, scale):
    usable = [(i, str(label), [int(np.floor(scale * float(x))) for x in vector]) for i, label, vector in rows
              if i is not None and label is not None and vector and all(x is not None and np.isfinite(x) for x in vector)]
    out = set()
    for anchor, label, point in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(point, other)), i, l) for i, l, other in usable if len(other) == len(point))
        best = [(-s, i) for s, i, l in scored if l == label and i != anchor][:positives]
        for score, positive in best:
            fit = [(-s, i) for s, i, l in scored if l != label and low * score <= -100 * s <= high * score]
            out |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fit[:count], 1)}
    return out


def made_up_vectors(spark, rows=400, width=12, seed=1):
    draw = np.random.default_rng(seed)
    centre = draw.normal(size=width)
    table = [(i, int(draw.integers(0, 3)), (centre + draw.normal(size=width)).round(1).tolist()) for i in range(rows)]
    table += [(1001, None, [1.0] * width), (1002, 1, None), (1003, 1, [None] * width), (1004, 1, [float("nan")] * width),
              (1005, 1, [float("inf")] * width), (1006, 1, []), (None, 1, [1.0] * width), (1010, 2, [1.0] * 3), (1007, 1, [2.0] * 3), (1020, 2, [1.5] * 3)]
    table += [(2000 + i, i % 3, table[10][2]) for i in range(9)]  # ties
    return table, spark.createDataFrame([(*r, "x", 1) for r in table], "vec_id long, label int, embedding array<double>, score string, `group` int")


@pytest.mark.parametrize("blocks", [False, True])
def test_matches_a_comparison_of_all_rows(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(negatives, "ROW_BLOCK", 50)
        monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    rows, frame = made_up_vectors(spark)
    found = negatives.hard_negatives(frame, "vec_id % 10 = 0", positives=3, negatives=4)
    expected = plain_negatives(rows, lambda i: i % 10 == 0, 3, 4, 30, 90, 256)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 100


@pytest.mark.parametrize("width, size", [(3, 5), (64, 300), (64, 60_000), (1_000, 2_000), (5_000, 100_000)])
def test_residue_products_are_exact(width, size):
    draw = np.random.default_rng(width + size)
    left, right = draw.integers(-size, size + 1, (20, width)), draw.integers(-size, size + 1, (30, width))
    right[0] = left[0] = size  # the largest product
    primes = negatives.residue_primes(width, width * size * size)
    assert (negatives.exact_products(negatives.residues(left, primes), negatives.residues(right, primes), primes) == left @ right.T).all()


def test_no_rows(spark):
    frame = made_up_vectors(spark)[1].limit(0)
    assert negatives.hard_negatives(frame, "vec_id % 10 = 0").count() == 0
