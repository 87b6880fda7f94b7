"""Running league factors and mood-outcome counts over a stream of finished matches.

Each job reads the match files as a stream, drops repeated deliveries by match id
(a streaming de-duplication whose state holds every id seen, so a copy arriving
weeks later is still recognised and late first deliveries are still counted),
keeps grouped counts in streaming state, and rewrites a small result table from
the complete counts after every micro-batch. Progress and state live in the
checkpoint folder, so a stopped job resumes where it left off and a rerun over
the same files gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import ratio_half_up
from pitchside.operators import features as feat
from pitchside.schema import match_schema

def match_stream(spark: SparkSession, folder: str, file_glob: str = "*", files_per_batch: int = 1000) -> DataFrame:
    """Finished matches read as a stream from the parquet files that ``file_glob`` names
    in ``folder``; new files are picked up as they land.

    A name may be a file or, as Spark writes tables, a folder of part files."""
    reader = spark.readStream.schema(match_schema(True)).option("maxFilesPerTrigger", files_per_batch)
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_glob}")
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(table):
        return reader.parquet(table.toString())
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def _run_complete(counts: DataFrame, table: str, checkpoint: str) -> None:
    """Runs a streaming aggregate until the source is drained, rewriting ``table``
    with the complete counts after each micro-batch."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def league_counts_stream(stream: DataFrame) -> DataFrame:
    """Per league: matches, home wins and draws, each match id counted once."""
    once = stream.select("id", "league_id", "target").dropDuplicates(["id"])
    return (
        once.where(F.col("league_id").isNotNull())
        .groupBy("league_id")
        .agg(
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if(F.col("target") == "home").alias("home_wins"),
            F.count_if(F.col("target") == "draw").alias("draws"),
        )
    )


def run_league_counts(spark: SparkSession, folder: str, file_glob: str, table: str, checkpoint: str) -> DataFrame:
    """Drains the stream into the league count table and returns the league factors."""
    _run_complete(league_counts_stream(match_stream(spark, folder, file_glob)), table, checkpoint)
    counts = spark.read.parquet(table)
    return counts.select(
        "league_id",
        "n_matches",
        ratio_half_up(F.nullif(F.col("home_wins"), F.lit(0)), "n_matches", 4).alias("home_factor"),
        ratio_half_up(F.nullif(F.col("draws"), F.lit(0)), "n_matches", 4).alias("draw_factor"),
    )


def mood_counts_stream(stream: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts per (home mood, result), each match id counted once; nulls shown as 'NULL'."""
    rows = stream.select("id", "target", *feat.mood_inputs())
    moods = feat.team_mood(rows, threshold).select("id", "home_mood", "target").dropDuplicates(["id"])
    return moods.groupBy(
        F.coalesce("home_mood", F.lit("NULL")).alias("home_mood"),
        F.coalesce("target", F.lit("NULL")).alias("target"),
    ).agg(F.count(F.lit(1)).alias("Absolute"))


def run_mood_counts(
    spark: SparkSession, folder: str, file_glob: str, table: str, checkpoint: str, threshold: float = 0.5
) -> DataFrame:
    """Drains the stream into the mood-outcome count table and returns counts and shares."""
    _run_complete(mood_counts_stream(match_stream(spark, folder, file_glob), threshold), table, checkpoint)
    counts = spark.read.parquet(table)
    return counts.withColumn("Relative", F.col("Absolute") / F.sum("Absolute").over(Window.partitionBy("home_mood")))
