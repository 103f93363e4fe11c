"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest

from linesmith.llm import negatives
from linesmith.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, components array<double>"


def brute_force(rows, anchors):
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = []
    for a, label, x in (r for r in rows if r[0] in anchors):
        scored = [(-int(sum(int(p) * int(q) for p, q in zip(x, y))), i, other) for i, other, y in rows if i != a and len(x) == len(y)]
        scored.sort()
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            out += [(a, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [60, 2**30])
def test_equals_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "LEAF", 8)
    monkeypatch.setattr(negatives, "QUERIES", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 4))
    x = np.floor((centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 4)) / 3) * scale / 10)
    x[100:160] = x[100]  # Ties between equal vectors.
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(x.tolist())]
    rows += [(1000, None, [1.0] * 4), (1001, 1, None), (1002, 1, [1.0, None, 2.0, 3.0]), (1003, 0, [5.0, 9.0]), (1004, 0, [5.0, 8.0])]
    rows += [(1005, 1, [4.0, 6.0]), (1006, 1, [])]
    asked = {*range(0, 700, 23), 100, 1000, 1001, 1003, 1006}
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(table, table.where(table.vec_id.isin(list(asked))))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, asked)


def test_infinite_components_and_empty_tables(spark):
    rows = [(1, 1, [1.0, float("inf")]), (2, 1, [float("nan"), 1.0]), (3, 1, [2.0, 2.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(table, table).collect() == []
    assert hard_negatives(table.limit(0), table.limit(0)).collect() == []
