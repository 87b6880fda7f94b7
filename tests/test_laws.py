"""Laws the queries must keep whatever the data."""

import math

from pyspark.sql import functions as F

from pitchside.plans import build, features, inference, leagues, probas, profiling
from pitchside.schema import FEATURES


def test_mood_diffs_are_opposite(spark, odd_dir):
    rows = features.team_mood(spark, odd_dir).where(F.col("home_mood_diff").isNotNull()).collect()
    assert rows and all(r["home_mood_diff"] == -r["away_mood_diff"] for r in rows)


def test_relative_sums_to_one_per_mood(spark, odd_dir):
    t = features.mood_outcome_table(spark, odd_dir).groupBy("home_mood").agg(F.sum("Relative").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0) for r in t)


def test_train_dates_precede_valid_dates(spark, small_dir):
    rows = build.split_training_matches(spark, small_dir)
    dated = rows.join(profiling.attach_scores(spark, small_dir).select("id", "match_date"), "id")
    last_train = dated.where(F.col("split") == "train").agg(F.max("match_date")).first()[0]
    first_valid = dated.where(F.col("split") == "valid").agg(F.min("match_date")).first()[0]
    assert last_train < first_valid
    assert rows.count() == rows.select("id").distinct().count()


def test_incomplete_and_complete_rows_partition_the_build(spark, small_dir):
    report = {r["split"]: r for r in build.complete_row_report(spark, small_dir).collect()}
    incomplete = build.incomplete_matches(spark, small_dir).groupBy("split").count().collect()
    for r in incomplete:
        assert report[r["split"]]["dropped"] == r["count"]


def test_validation_labels_do_not_change_features(spark, small_dir, tmp_path):
    """Relabelling every validation match must leave every feature as it was."""
    import shutil

    folder = tmp_path / "relabelled"
    folder.mkdir()
    for name in ("match_scores", "match_upcoming"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    valid = build.split_training_matches(spark, small_dir).where(F.col("split") == "valid").select("id")
    history = spark.read.parquet(f"{small_dir}/match_history.parquet")
    flipped = history.join(valid.withColumn("_v", F.lit(True)), "id", "left").withColumn(
        "target", F.when(F.col("_v"), F.lit("away")).otherwise(F.col("target"))
    ).drop("_v")
    flipped.coalesce(1).write.parquet(str(folder / "match_history.parquet"))
    before = build.feature_rows(spark, small_dir).drop("target")
    after = build.feature_rows(spark, str(folder)).drop("target")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_filled_probabilities_are_complete_and_sum_to_one(spark, odd_dir):
    rows = probas.fill_missing_probas(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert None not in (r["home"], r["draw"], r["away"])
        if r["source"] != "model":
            assert math.isclose(r["home"] + r["draw"] + r["away"], 1.0, abs_tol=1e-7)


def test_league_priors_sum_to_one(spark, small_dir):
    for r in probas.league_priors(spark, small_dir).collect():
        assert math.isclose(r["home"] + r["draw"] + r["away"], 1.0, abs_tol=1e-7)


def test_balanced_sample_has_equal_classes(spark, odd_dir):
    counts = [r["count"] for r in probas.balanced_sample(spark, odd_dir).groupBy("target").count().collect()]
    assert len(set(counts)) == 1 and len(counts) == 3


def test_describe_quartiles_are_column_values(spark, small_dir):
    rows = build.feature_rows(spark, small_dir).where(F.col("split") == "train")
    for r in build.describe_features(spark, small_dir).collect():
        values = {x[0] for x in rows.select(r["column"]).where(F.col(r["column"]).isNotNull()).collect()}
        if not values:
            continue
        for q in ("q_25", "median", "q_75", "min", "max"):
            assert r[q] in {float(v) for v in values}


def test_select_features_keeps_all_nine(spark, small_dir):
    got = inference.select_features(spark, small_dir).collect()
    assert sorted(r["feature"] for r in got) == sorted(FEATURES)
    by = {r["feature"]: r for r in got}
    assert by["home_mood_diff"]["removed"] is False
    # The two mood diffs are exact negatives, so the later one is always removed.
    assert by["away_mood_diff"]["removed"] is True


def test_factor_stability_rows(spark, small_dir):
    got = {r["factor"]: r for r in inference.factor_stability(spark, small_dir).collect()}
    assert set(got) == {"home_factor", "draw_factor"}


def test_team_recent_matches_are_latest_first(spark, small_dir):
    rows = profiling.team_recent_matches(spark, small_dir, n=5).collect()
    assert 0 < len(rows) <= 5
    dates = [r["match_date"] for r in rows]
    assert dates == sorted(dates, reverse=True)


def test_paired_factors_are_complete(spark, small_dir):
    for r in leagues.paired_league_factors(spark, small_dir, min_matches=2).collect():
        assert None not in tuple(r)
