"""The fitted feature build saves, reloads and reproduces itself; the stores keep
their records."""

from pyspark.sql import functions as F

from pitchside.plans import build
from pitchside.workspace import store_path
from tests.conftest import rows_of


def test_roundtrip_equals_build(spark, small_dir):
    built = build.build_feature_tables(spark, small_dir)
    again = build.feature_build_roundtrip(spark, small_dir)
    assert rows_of(built.collect()) == rows_of(again.collect())


def test_build_rerun_replaces_only_its_partitions(spark, small_dir):
    build.build_feature_tables(spark, small_dir, id_data="build-a")
    build.build_feature_tables(spark, small_dir, id_data="build-b")
    first = build.load_features(spark, "build-a").count()
    build.build_feature_tables(spark, small_dir, id_data="build-a")
    assert build.load_features(spark, "build-a").count() == first
    assert build.load_features(spark, "build-b").count() == first
    records = spark.read.parquet(store_path(spark, "build_runs")).where(F.col("id_data") == "build-a")
    row = records.first()
    assert row["transformer_stages_order"][0] == "TeamMoodTransformer"
    assert any(p["param"] == "n_matches_min" and p["value"] == "6" for p in row["stage_params"])


def test_split_membership_is_rewritten(spark, small_dir):
    a = build.split_training_matches(spark, small_dir).count()
    b = build.split_training_matches(spark, small_dir).count()
    assert a == b


def test_records_are_readable(spark, small_dir):
    from pitchside.sources.records import load_records

    build.build_feature_tables(spark, small_dir, id_data="build-r")
    got = load_records(spark, "build", "build-r")
    assert got.count() >= 1
