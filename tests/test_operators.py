"""Known answers for split, profiling, sampling, priors and metrics operators."""

import math

from pyspark.sql import functions as F
from pitchside.operators.frames import round_columns
from pitchside.operators.priors import UNIFORM, league_prior_table, with_prior
from pitchside.operators.profile import describe_columns, histogram, key_overlap
from pitchside.operators.ranking import global_row_number, sum_before
from pitchside.operators.split import chronological_split
from pitchside.plans.extras import FAMILIES, history_families


def test_cutoff_is_first_week_strictly_above_threshold(spark):
    # Five Mondays with two matches each: week 4 reaches exactly 0.8 and still trains.
    days = ["2021-01-04", "2021-01-11", "2021-01-18", "2021-01-25", "2021-02-01"]
    rows = [(f"m{i}{j}", d) for i, d in enumerate(days) for j in range(2)] + [("undated", None)]
    df = spark.createDataFrame(rows, "id string, d string").select("id", F.to_date("d").alias("match_date"))
    got = {r["id"]: (r["split"], str(r["cutoff"])) for r in chronological_split(df, 0.8).collect()}
    assert got["m30"] == ("train", "2021-02-01")
    assert got["m40"] == ("valid", "2021-02-01")
    assert got["undated"][0] is None


def test_histogram_last_bin_closed_and_zeros_count(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    got = sorted((r["bin"], r["count"], r["low"], r["high"]) for r in histogram(df, "x", 2).collect())
    assert got == [(1, 2, 0.0, 2.0), (2, 3, 2.0, 4.0)]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [tuple(r) for r in histogram(df, "x", 10).collect()] == [(1, 5.0, 5.0, 2)]


def test_key_overlap_null_matches_null(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("b",), ("c",), (None,)], "k string")
    got = {r["region"]: (r["n"], r["share"]) for r in key_overlap(left, right, "k").collect()}
    assert got == {"left_only": (1, 0.25), "both": (2, 0.5), "right_only": (1, 0.25)}


def test_global_row_number_and_prefix_sums(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).cast("double").alias("x"), F.lit(1).alias("w"))
    ranked = global_row_number(df, ["x"], "rank")
    assert all(r["rank"] == int(r["x"]) + 1 for r in ranked.collect())
    before = sum_before(df, "x", "w", "b")
    assert all(r["b"] == int(r["x"]) for r in before.collect())


def test_league_prior_falls_back_to_uniform(spark):
    rows = [("A", "home")] * 3 + [("A", "draw")] * 2 + [("A", "away")]
    train = spark.createDataFrame([(f"m{i}", lg, t) for i, (lg, t) in enumerate(rows)], "id string, league_id string, target string")
    evals = spark.createDataFrame([("x", "A", "home"), ("y", "Z", "away"), ("z", None, "draw")], "id string, league_id string, target string")
    got = {r["id"]: (r["home"], r["draw"], r["away"]) for r in with_prior(evals, "league", train).collect()}
    assert got["x"] == (0.5, 2 / 6, 1 / 6)
    assert got["y"] == UNIFORM and got["z"] == UNIFORM
    table = {r["league_id"]: r for r in league_prior_table(train).collect()}
    assert tuple(table[None][c] for c in ("home", "draw", "away")) == UNIFORM


def test_rounding_to_whole_numbers(spark):
    df = spark.createDataFrame([(2.5,)], "x double")
    assert round_columns(df, ["x"], 0).first()["x"] == 3.0
    assert describe_columns(df, ["x"], 0).first()["max"] == 3.0


def test_keeping_some_history_families_equals_dropping_the_others(spark, small_dir):
    kept = history_families(spark, small_dir)
    dropped = history_families(spark, small_dir, [f for f in FAMILIES if f != "rating"], keep=False)
    assert kept.columns == dropped.columns and len(kept.columns) == 50
    assert kept.exceptAll(dropped).isEmpty()
