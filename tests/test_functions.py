"""Known answers for column functions and per-match features on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from pitchside.functions import argmax_label, parse_cup_flag, parse_history_flag, parse_score, row_mean, week_start
from pitchside.operators import features as feat
from pitchside.schema import history_col


def test_history_flags(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (2.0,), (None,)], "x float")
    assert [r[0] for r in df.select(parse_history_flag("x")).collect()] == [True, False, False, None]


def test_cup_flag(spark):
    df = spark.createDataFrame([("True",), ("1",), ("1.0",), (None,), ("",), ("false",), ("0",)], "x string")
    assert [r[0] for r in df.select(parse_cup_flag("x")).collect()] == [1, 1, None, None, None, 0, 0]


@pytest.mark.parametrize(
    "score, expected",
    [
        ("2-1", (2, 1, "HOME")),
        ("0-0", (0, 0, "DRAW")),
        ("9-10", (9, 10, "AWAY")),
        ("2 - 1", (2, 1, "HOME")),
        (" 3-1 ", (3, 1, "HOME")),
        ("3", (None, None, None)),
        ("-1", (None, None, None)),
        ("2:1", (None, None, None)),
        ("", (None, None, None)),
        ("abandoned", (None, None, None)),
        ("1-2-3", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_parse_score(spark, score, expected):
    df = spark.createDataFrame([(score,)], "s string")
    got = df.select(parse_score("s").alias("p")).select("p.*").first()
    assert tuple(got) == expected


def test_argmax_first_wins_ties(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.1, 0.2, 0.7), (None, 0.3, 0.2), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(argmax_label(["a", "b", "c"], ["home", "draw", "away"])).collect()]
    assert got == ["home", "away", "draw", None]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()] == [2.0, None]


def test_week_starts_monday(spark):
    df = spark.createDataFrame([("2021-02-28",), ("2021-03-01",)], "d string").select(F.to_date("d").alias("d"))
    got = [str(r[0]) for r in df.select(week_start("d")).collect()]
    assert got == ["2021-02-22", "2021-03-01"]


def _history_row(spark, home_ratings, away_ratings, home_goals=(), away_goals=()):
    """A made-up match row with the given history slots filled."""
    cols, vals, types = ["id"], ["m1"], ["id string"]
    for side, ratings, goals in (("home", home_ratings, home_goals), ("away", away_ratings, away_goals)):
        for i in range(1, 11):
            r = ratings[i - 1] if i <= len(ratings) else (None, None)
            g = goals[i - 1] if i <= len(goals) else (None, None)
            for name, v in (("rating", r[0]), ("opponent_rating", r[1]), ("goal", g[0]), ("opponent_goal", g[1])):
                c = history_col(side, name, i)
                cols.append(c)
                vals.append(None if v is None else float(v))
                types.append(f"{c} float")
    return spark.createDataFrame([tuple(vals)], ", ".join(types))


def test_team_mood_means_and_diffs(spark):
    row = _history_row(spark, [(8, 5), (6, 7)], [(5, 6), (9, None)])
    got = feat.team_mood(row, 0.5).first()
    assert got["home_history_mood_mean"] == 1.0
    assert got["away_history_mood_mean"] == -1.0
    assert got["home_mood_diff"] == 2.0 and got["away_mood_diff"] == -2.0
    assert got["home_mood"] == "OPTIMISTIC" and got["away_mood"] == "PESSIMISTIC"


def test_mood_category_threshold(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (-0.5,), (None,)], "x double")
    got = [r[0] for r in df.select(feat.mood_category(F.col("x"), 0.5)).collect()]
    assert got == ["NEUTRAL", "OPTIMISTIC", "PESSIMISTIC", None]


def test_result_form_counts_missing_slots_as_draws(spark):
    goals = [(2, 1), (3, 0), (1, 0), (0, 2)]
    row = _history_row(spark, [], [], home_goals=goals)
    got = feat.team_result_form(row).first()
    assert math.isclose(got["home_result_history_mean"], 0.2)
    assert got["away_result_history_mean"] == 0.0


def test_league_factors_known_answer(spark):
    rows = (
        [("A", "home")] * 3 + [("A", "draw")] * 2 + [("A", "away")]
        + [("B", "away")] * 6
        + [("C", "home")] * 5
    )
    df = spark.createDataFrame([(f"m{i}", lg, t) for i, (lg, t) in enumerate(rows)], "id string, league_id string, target string")
    got = {r["league_id"]: r for r in feat.league_factors(df, 6).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["home_factor"] == 0.5 and got["A"]["draw_factor"] == 0.3333
    assert got["B"]["home_factor"] is None and got["B"]["draw_factor"] is None
