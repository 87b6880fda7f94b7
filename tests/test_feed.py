"""Scoring of feed records with stored models. Records and matches are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from pitchside.plans.feed import feed_rejects, predict_feed_files, score_feed, store_best_model
from pitchside.schema import FEATURES
from pitchside.sources.tables import read_table


def test_rejects_name_each_fault(spark):
    files = spark.createDataFrame([(0, "id,match_date,target"), (1, None)], "file_id long, header string")
    lines = [(1, 0, "7,2020-01-02,home"), (2, 0, "8,soon,home"), (3, 0, "9,2020-01-02"), (4, 5, "1,2"), (5, 1, "1,2")]
    got = {r.line_id: r.fault for r in feed_rejects(files, spark.createDataFrame(lines, "line_id long, file_id long, line string")).collect()}
    assert got == {2: "unreadable: match_date", 3: "cut off", 4: "no header", 5: "no header"}


def test_feed_is_scored_by_its_own_fields(spark, small_dir, tmp_path):
    path = f"{tmp_path}/stored"
    store_best_model(spark, small_dir, path)
    files, lines = read_table(spark, small_dir, "feed_files"), read_table(spark, small_dir, "feed_lines")
    got = {r.line_id: r for r in score_feed(spark, files, lines, path).collect()}
    assert len(got) == lines.join(files, "file_id").count()
    assert all(abs(r.home + r.draw + r.away - 1) < 1e-6 for r in got.values())
    alone = score_feed(spark, files, lines.where(F.col("line_id") % 7 == 0), path).collect()
    assert alone and all(got[r.line_id] == r for r in alone)
    assert predict_feed_files(spark, small_dir).columns == ["line_id", "id", *FEATURES, "home", "draw", "away"]
