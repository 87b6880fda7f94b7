"""Filling from similar rows against a comparison with every row."""

import random

import numpy as np
import pytest

from pitchside.operators import neighbours
from pitchside.operators.neighbours import fill_from_neighbours
from pitchside.plans.build import feature_rows, impute_similar_matches
from pitchside.schema import TRAINING_FEATURES


def brute_force(donors, rows, k):
    x = np.array([d[1:] for d in donors], float)
    spread = x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    used = spread > 0
    out = {}
    for name, *values in rows:
        row = np.array(values, float)
        has = used & ~np.isnan(row)
        far = np.sqrt((((x[:, has] - row[has]) / spread[has]) ** 2).sum(axis=1)).round(9)
        near = sorted(range(len(x)), key=lambda i: (far[i], donors[i][0]))[:k]
        out[name] = np.where(np.isnan(row), x[near].mean(axis=0), row)
    return out


def same(got, want, cols):
    assert got.keys() == want.keys()
    for name, row in got.items():
        assert [row[c] for c in cols] == pytest.approx(want[name].tolist(), abs=1e-9), name


@pytest.mark.parametrize("step", [0.0, 0.5])
def test_neighbours_are_those_of_a_full_comparison(spark, monkeypatch, step):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 8)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    draw = random.Random(5)
    value = lambda: round(draw.gauss(0, 2) / step) * step if step else draw.gauss(0, 2)
    donors = [(str(i), value(), value(), value(), 4.0) for i in range(900)] + [(f"same{i}", 1.0, 1.0, 1.0, 4.0) for i in range(300)]
    rows = [(str(i), *(None if draw.random() < 0.4 else value() for _ in range(3)), None) for i in range(80)] + [("none", *[None] * 4), ("far", 90.0, None, -70.0, 1.0)]
    schema = "id string, a double, b double, c double, d double"
    got = fill_from_neighbours(spark.createDataFrame(donors, schema), spark.createDataFrame(rows, schema), ["a", "b", "c", "d"], 10)
    got = {r.id: r for r in got.collect()}
    same(got, brute_force(donors, rows, 10), "abcd")
    assert got["none"].n_filled == 4 and got["far"].n_filled == 1


def test_a_sample_of_rows_rules_out_boxes():
    low, high, held = np.array([[0.0, 0.0], [1.5, 0.0]]), np.array([[1.0, 9.0], [2.5, 9.0]]), np.array([5, 5])
    near = lambda sample: neighbours.near_cells(np.array([1.0, 1.0]), low, high, held, 2, np.array(sample).T).tolist()
    assert near([[0.9, 1.0], [1.0, 1.1]]) == [0]
    assert near([[0.9, 1.0], [1.0, 1.6]]) == near([[0.9, 1.0]]) == [0, 1]


def test_without_complete_rows_nulls_stay(spark):
    schema = "id string, a double, b double"
    got = fill_from_neighbours(spark.createDataFrame([], schema), spark.createDataFrame([("1", None, 2.0)], schema), ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [("1", None, 2.0, 0)]


def test_upcoming_matches_are_filled_from_similar_ones(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [(r["split"], r["id"], *(r[c] for c in TRAINING_FEATURES)) for r in feature_rows(spark, folder).collect()]
        donors = [r[1:] for r in rows if r[0] != "test" and None not in r]
        want = brute_force(donors, [r[1:] for r in rows if r[0] == "test"], 10)
        same({r.id: r for r in impute_similar_matches(spark, folder).collect()}, want, TRAINING_FEATURES)
