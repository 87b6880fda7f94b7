"""CSV round trips of the 190-column match table and the column helpers."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.operators.frames import (
    date_range_filter,
    distinct_by_key,
    history_family_select,
    numeric_feature_select,
    round_columns,
)
from pitchside.sources.csv_io import csv_sink, match_ingest, typed_csv_scan
from pitchside.sources.tables import read_match_history
from tests.conftest import rows_of


def test_csv_roundtrip_is_exact(spark, small_dir, tmp_path):
    history = read_match_history(spark, small_dir)
    csv_sink(history, str(tmp_path / "train"))
    back = typed_csv_scan(spark, str(tmp_path / "train"))
    assert back.schema == history.schema
    assert rows_of(back.collect()) == rows_of(history.collect())


def test_unknown_columns_read_as_text_and_separator_is_honoured(spark, tmp_path):
    df = spark.createDataFrame([("1", "2.5", "x")], "id string, n_matches string, extra string")
    csv_sink(df, str(tmp_path / "t"), sep=";")
    back = typed_csv_scan(spark, str(tmp_path / "t"), sep=";")
    assert back.columns == ["id", "n_matches", "extra"] and back.first()["n_matches"] == "2.5"


def test_ingest_parses_flags(spark, small_dir, tmp_path):
    csv_sink(read_match_history(spark, small_dir), str(tmp_path / "raw"))
    parsed = match_ingest(spark, str(tmp_path / "raw"))
    assert dict(parsed.dtypes)["home_team_history_is_cup_1"] == "boolean"
    assert dict(parsed.dtypes)["is_cup"] == "int"


def test_family_and_numeric_selection(spark, small_dir):
    history = read_match_history(spark, small_dir)
    ratings = history_family_select(history, ["rating"])
    assert len(ratings.columns) == 10 + 20
    assert "home_team_history_goal_1" not in ratings.columns
    numeric = numeric_feature_select(history, ["id", "target"])
    assert numeric.columns[:2] == ["id", "target"] and "home_team_history_rating_1" in numeric.columns
    assert "home_team_history_coach_1" not in numeric.columns


def test_date_range_filter_with_month_bounds(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 31),), (dt.date(2020, 4, 1),), (None,)], "d date")
    assert date_range_filter(df, "d", start="2020-04").count() == 1
    assert date_range_filter(df, "d").count() == 2


def test_round_and_distinct_helpers(spark):
    df = spark.createDataFrame([("a", 2, 1.005), ("a", 1, 2.0), ("b", 3, 0.125)], "k string, o int, x double")
    assert {r["k"]: r["o"] for r in distinct_by_key(df, ["k"], "o").collect()} == {"a": 1, "b": 3}
    assert round_columns(df, ["x"], 2).where(F.col("k") == "b").first()["x"] == 0.13


def test_category_order_and_split_members(spark, small_dir):
    from pitchside.operators.frames import category_order, split_members
    from pitchside.plans.build import load_split_ids, split_training_matches

    df = spark.createDataFrame([("NEUTRAL",), ("OPTIMISTIC",), ("x",), ("PESSIMISTIC",)], "m string")
    got = [r["m"] for r in category_order(df, "m", ["PESSIMISTIC", "NEUTRAL", "OPTIMISTIC"]).collect()]
    assert got == ["PESSIMISTIC", "NEUTRAL", "OPTIMISTIC", "x"]
    split_training_matches(spark, small_dir)
    train_ids = load_split_ids(spark, small_dir, "train")
    history = read_match_history(spark, small_dir)
    members = split_members(history, train_ids).select("id").distinct().count()
    assert members == train_ids.count()
