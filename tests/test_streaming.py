"""Streaming jobs: repeated deliveries count once and a restart resumes."""

from pyspark.sql import functions as F

from pitchside.plans import features
from pitchside.streaming.running_tables import run_league_counts, run_mood_counts
from tests.conftest import rows_of


def _split_into_files(spark, small_dir, folder):
    history = spark.read.parquet(f"{small_dir}/match_history.parquet")
    early = history.where(F.col("match_date") < "2019-06-01")
    late = history.where((F.col("match_date") >= "2019-06-01") | F.col("match_date").isNull())
    early.coalesce(1).write.parquet(str(folder / "batch1"))
    # A second delivery repeats a slice of the first one.
    late.unionByName(early.limit(20)).coalesce(1).write.parquet(str(folder / "batch2"))


def test_league_counts_survive_restart(spark, small_dir, tmp_path):
    _split_into_files(spark, small_dir, tmp_path)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    part1 = next((tmp_path / "batch1").glob("*.parquet"))
    part1.rename(incoming / "a.parquet")
    run_league_counts(spark, str(incoming), "*.parquet", table, ckpt).collect()
    part2 = next((tmp_path / "batch2").glob("*.parquet"))
    part2.rename(incoming / "b.parquet")
    resumed = run_league_counts(spark, str(incoming), "*.parquet", table, ckpt)
    batch = features.league_factors(spark, small_dir)
    assert rows_of(resumed.collect()) == rows_of(batch.collect())


def test_mood_counts_match_batch(spark, small_dir, tmp_path):
    got = run_mood_counts(spark, small_dir, "match_history.parquet", str(tmp_path / "t"), str(tmp_path / "c"))
    want = features.mood_outcome_table(spark, small_dir)
    assert rows_of(got.select("home_mood", "target", "Absolute", "Relative").collect()) == rows_of(want.collect())


def test_a_table_of_part_files_streams_like_a_single_file(spark, small_dir, tmp_path):
    history = spark.read.parquet(f"{small_dir}/match_history.parquet")
    history.repartition(5).write.parquet(str(tmp_path / "match_history.parquet"))
    got = run_league_counts(spark, str(tmp_path), "match_history.parquet", str(tmp_path / "t"), str(tmp_path / "c"))
    assert rows_of(got.collect()) == rows_of(features.league_factors(spark, small_dir).collect())
