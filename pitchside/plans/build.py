"""The feature build: split membership, the nine model features per match, the
versioned feature store and the queries that profile the built rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators import features as feat
from pitchside.operators.missing import complete_rows
from pitchside.operators.model_stages import load_in_new_session
from pitchside.operators.neighbours import fill_from_neighbours
from pitchside.operators.profile import describe_columns, histogram, null_profile
from pitchside.operators.stages import (
    CupFlagTransformer,
    LeagueFactorEstimator,
    SelectColumnsTransformer,
    TeamMoodTransformer,
    TeamResultFormTransformer,
    stage_params,
)
from pitchside.plans import matches as pm
from pitchside.schema import FEATURE_IDENTITY, FEATURES, TRAINING_FEATURES
from pitchside.sources.tables import distinct_by_id, read_match_history, read_match_upcoming
from pitchside.plans.sqlgen import SQL_FEATURE_ROWS, SQL_NULL_FEATURES, SQL_SPLIT, sql_ratio_half_up
from pitchside.workspace import staged, store_path

# Source columns that the feature build reads.
BUILD_INPUTS = [
    "id", "target", "home_team_name", "away_team_name", "match_date", "league_name", "league_id", "is_cup",
    *feat.mood_inputs(), *feat.form_inputs(),
]
FEATURE_COLUMNS = [c for c in FEATURE_IDENTITY if c != "split"] + list(FEATURES)


def run_key(*parts: object) -> str:
    """A stable id for a build of given inputs and parameters, so a rerun replaces it."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, "|".join(map(str, parts))))


def split_training_matches(spark: SparkSession, folder: str, threshold: float = 0.80) -> DataFrame:
    """Chronological train / valid split of scored finished matches at a weekly cutoff.

    Writes the membership as one id table per split (a rerun replaces it) and returns
    ``id, split, cutoff`` read back from that store; undated matches have a null split.
    """
    result = pm.split_training_matches(spark, folder, threshold)
    path = store_path(spark, "split_ids", run_key(folder, threshold))
    result.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("id", "split", "cutoff")


SPLIT_TRAINING_MATCHES_SQL = SQL_SPLIT


def load_split_ids(spark: SparkSession, folder: str, split: str, threshold: float = 0.80) -> DataFrame:
    """Ids of one split from the stored membership (written by split_training_matches)."""
    path = store_path(spark, "split_ids", run_key(folder, threshold))
    return spark.read.parquet(path).where(F.col("split") == split).select("id")


def feature_pipeline(threshold: float = 0.5, n_matches_min: int = 6) -> Pipeline:
    """Mood, result form, cup flag, league factors (fitted), then the feature columns."""
    return Pipeline(
        stages=[
            TeamMoodTransformer(threshold=threshold),
            TeamResultFormTransformer(),
            CupFlagTransformer(),
            LeagueFactorEstimator(n_matches_min=n_matches_min),
            SelectColumnsTransformer(columns=FEATURE_COLUMNS),
        ]
    )


def build_inputs(spark: SparkSession, folder: str, threshold: float = 0.80) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Raw finished rows, the split of each finished match, the training rows and the
    raw upcoming rows."""
    history = read_match_history(spark, folder).select(*BUILD_INPUTS)
    upcoming = read_match_upcoming(spark, folder).select(
        *[F.lit(None).cast("string").alias(c) if c == "target" else F.col(c) for c in BUILD_INPUTS]
    )
    splits = pm.split_training_matches(spark, folder, threshold).where(F.col("split").isNotNull()).select("id", "split")
    # Only id, league and target of training rows reach the league fit, so the
    # semi join moves three columns however wide the source is.
    train = history.join(splits.where(F.col("split") == "train").select("id"), "id", "left_semi")
    return history, splits, train, upcoming


def apply_build(model: PipelineModel, history: DataFrame, splits: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Apply a fitted build to finished and upcoming rows; one row per match with its split.

    Features are computed row by row before de-duplication, so only the narrow
    feature rows are shuffled.
    """
    finished = distinct_by_id(model.transform(history)).join(splits, "id", "inner")
    tests = distinct_by_id(model.transform(upcoming)).withColumn("split", F.lit("test"))
    out = finished.unionByName(tests)
    return out.select("id", "split", *[c for c in FEATURE_COLUMNS if c != "id"])


def feature_rows(
    spark: SparkSession, folder: str, threshold: float = 0.80, mood_threshold: float = 0.5, n_matches_min: int = 6
) -> DataFrame:
    """The built feature rows of train, valid and test matches (computed, not stored)."""
    history, splits, train, upcoming = build_inputs(spark, folder, threshold)
    model = feature_pipeline(mood_threshold, n_matches_min).fit(train)
    return apply_build(model, history, splits, upcoming)


BUILD_FEATURE_TABLES_SQL = SQL_FEATURE_ROWS


BUILD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id_data", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("use_features", T.ArrayType(T.StringType())),
        T.StructField("transformer_stages_order", T.ArrayType(T.StringType())),
        T.StructField(
            "stage_params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("stage", T.StringType()), T.StructField("param", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
    ]
)


def build_feature_tables(
    spark: SparkSession,
    folder: str,
    threshold: float = 0.80,
    mood_threshold: float = 0.5,
    n_matches_min: int = 6,
    id_data: str | None = None,
) -> DataFrame:
    """Builds the nine model features for train, valid and test matches and stores them.

    The table is written partitioned by build id and split with dynamic partition
    overwrite, so rerunning one build replaces only its own partitions; a build
    record (id, time, features, stage order, stage parameters) is appended to the
    build-run table. Returns the stored rows of this build.
    """
    id_data = id_data or run_key(folder, threshold, mood_threshold, n_matches_min)
    history, splits, train, upcoming = build_inputs(spark, folder, threshold)
    model = feature_pipeline(mood_threshold, n_matches_min).fit(train)
    rows = apply_build(model, history, splits, upcoming)
    path = store_path(spark, "features")
    (
        rows.withColumn("id_data", F.lit(id_data))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_data", "split")
        .parquet(path)
    )
    record = spark.createDataFrame(
        [
            (
                id_data,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                list(FEATURES),
                [type(s).__name__ for s in model.stages],
                [(p["stage"], p["param"], p["value"]) for p in stage_params(model)],
            )
        ],
        BUILD_RECORD_SCHEMA,
    )
    record.write.mode("append").parquet(store_path(spark, "build_runs"))
    return load_features(spark, id_data)


def load_features(spark: SparkSession, id_data: str, split: str | None = None) -> DataFrame:
    """Reads one build's feature rows from the store; partition pruning skips other builds."""
    stored = spark.read.parquet(store_path(spark, "features")).where(F.col("id_data") == id_data)
    if split is not None:
        stored = stored.where(F.col("split") == split)
    return stored.select("id", "split", *[c for c in FEATURE_COLUMNS if c != "id"])


def feature_build_roundtrip(spark: SparkSession, folder: str, threshold: float = 0.80) -> DataFrame:
    """Fits the feature build, saves it with its league lookup, reloads it in a fresh
    session and applies it without refitting."""
    history, splits, train, upcoming = build_inputs(spark, folder, threshold)
    model = feature_pipeline(0.5, 6).fit(train)
    path = store_path(spark, "models", "feature_build", run_key(folder, threshold))
    model.write().overwrite().save(path)
    fresh, reloaded = load_in_new_session(spark, path)
    h2, s2, _, u2 = build_inputs(fresh, folder, threshold)
    return apply_build(reloaded, h2, s2, u2)


def split_shares(spark: SparkSession, folder: str, threshold: float = 0.80) -> DataFrame:
    """Matches in train, valid and test and their share of all three (half up, 4 decimals)."""
    from pitchside.functions import ratio_half_up
    from pyspark.sql import Window

    splits = pm.split_training_matches(spark, folder, threshold).where(F.col("split").isNotNull()).select("split")
    tests = distinct_by_id(read_match_upcoming(spark, folder), []).select(F.lit("test").alias("split"))
    counts = splits.unionByName(tests).groupBy("split").agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy())
    return counts.select("split", "matches", ratio_half_up(F.col("matches"), total, 4).alias("share"))


SPLIT_SHARES_SQL = f"""
WITH c AS (
  SELECT split, COUNT(*) AS matches FROM ({SQL_SPLIT}) WHERE split IS NOT NULL GROUP BY split
  UNION ALL SELECT 'test', COUNT(DISTINCT id) FROM match_upcoming
)
SELECT split, matches, {sql_ratio_half_up('matches', '(SELECT SUM(matches) FROM c)')} AS share FROM c
"""


def complete_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: built rows, rows with all nine features, rows dropped and the percent dropped."""
    rows = feature_rows(spark, folder)
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    report = rows.groupBy("split").agg(F.count(F.lit(1)).alias("before"), F.count_if(complete).alias("after"))
    report = report.withColumn("dropped", F.col("before") - F.col("after"))
    pct = F.round(F.try_divide(F.col("dropped").cast("decimal(18,0)") * 100, F.col("before").cast("decimal(18,0)")), 2)
    return report.select("split", "before", "after", "dropped", pct.cast("double").alias("percent"))


COMPLETE_ROW_REPORT_SQL = f"""
SELECT split, COUNT(*) AS before, COUNT(*) FILTER (WHERE n = 0) AS after, COUNT(*) FILTER (WHERE n > 0) AS dropped,
       CAST(((2 * 10000 * COUNT(*) FILTER (WHERE n > 0) + COUNT(*)) // (2 * COUNT(*))) AS DOUBLE) / 100.0 AS percent
FROM (SELECT split, {SQL_NULL_FEATURES} AS n FROM ({SQL_FEATURE_ROWS})) GROUP BY split
"""


def incomplete_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Built rows that miss at least one of the nine features, with how many they miss."""
    rows = feature_rows(spark, folder)
    n_null = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in FEATURES)
    return rows.select("id", "split", n_null.cast("int").alias("n_null")).where(F.col("n_null") > 0)


INCOMPLETE_MATCHES_SQL = f"""
SELECT id, split, CAST(n AS INTEGER) AS n_null
FROM (SELECT id, split, {SQL_NULL_FEATURES} AS n FROM ({SQL_FEATURE_ROWS})) WHERE n > 0
"""


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null rate of each built feature per dataset, and rows missing any feature."""
    rows = feature_rows(spark, folder)
    prof = null_profile(rows, list(FEATURES), "split")
    return prof.select(
        F.col("split").alias("dataset"),
        F.col("column").alias("feature"),
        "n_rows",
        F.coalesce("null_rate", F.lit(0.0)).alias("null_rate"),
        "rows_any_null",
    )


MISSING_VALUE_REPORT_SQL = f"""
WITH r AS ({SQL_FEATURE_ROWS}),
l AS (
  SELECT split, f.feature, f.miss, n_any FROM (
    SELECT split, ({SQL_NULL_FEATURES}) > 0 AS n_any,
           [struct_pack(feature := 'home_mood_diff', miss := home_mood_diff IS NULL),
            struct_pack(feature := 'away_mood_diff', miss := away_mood_diff IS NULL),
            struct_pack(feature := 'home_history_mood_mean', miss := home_history_mood_mean IS NULL),
            struct_pack(feature := 'away_history_mood_mean', miss := away_history_mood_mean IS NULL),
            struct_pack(feature := 'home_result_history_mean', miss := home_result_history_mean IS NULL),
            struct_pack(feature := 'away_result_history_mean', miss := away_result_history_mean IS NULL),
            struct_pack(feature := 'home_factor', miss := home_factor IS NULL),
            struct_pack(feature := 'draw_factor', miss := draw_factor IS NULL),
            struct_pack(feature := 'is_cup', miss := is_cup IS NULL)] AS fs
    FROM r), UNNEST(fs) AS t(f)
)
SELECT split AS dataset, feature, COUNT(*) AS n_rows,
       {sql_ratio_half_up('COUNT(*) FILTER (WHERE miss)', 'COUNT(*)')} AS null_rate,
       COUNT(*) FILTER (WHERE n_any) AS rows_any_null
FROM l GROUP BY split, feature
"""


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Min, quartiles, max and mean of each built feature on the training rows."""
    rows = feature_rows(spark, folder).where(F.col("split") == "train")
    return describe_columns(rows, list(FEATURES))


def feature_histogram(spark: SparkSession, folder: str, column: str = "home_mood_diff", bins: int = 10) -> DataFrame:
    """Equal-width histogram of one built feature on the training rows."""
    rows = feature_rows(spark, folder).where(F.col("split") == "train")
    return histogram(rows, column, bins)


FEATURE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT home_mood_diff AS x FROM ({SQL_FEATURE_ROWS}) WHERE split = 'train' AND home_mood_diff IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v),
j AS (SELECT lo, (hi - lo) / 10.0 AS w,
             CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(floor((x - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin
      FROM v CROSS JOIN b)
SELECT bin, lo + (bin - 1) * w AS low, lo + (bin - 1) * w + w AS high, COUNT(*) AS count FROM j GROUP BY bin, lo, w
"""


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with each null training feature replaced by its training median."""
    from pitchside.operators.missing import impute

    rows = feature_rows(spark, folder)
    cols = list(TRAINING_FEATURES)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return impute(train, test, cols).select("id", *cols)


IMPUTE_FEATURES_SQL = f"""
WITH r AS ({SQL_FEATURE_ROWS}),
m AS (SELECT quantile_disc(home_mood_diff, 0.5) AS a, quantile_disc(home_history_mood_mean, 0.5) AS b,
             quantile_disc(away_history_mood_mean, 0.5) AS c, quantile_disc(home_result_history_mean, 0.5) AS d,
             quantile_disc(away_result_history_mean, 0.5) AS e, quantile_disc(home_factor, 0.5) AS f,
             quantile_disc(draw_factor, 0.5) AS g
      FROM r WHERE split = 'train')
SELECT id, COALESCE(home_mood_diff, a), COALESCE(home_history_mood_mean, b), COALESCE(away_history_mood_mean, c),
       COALESCE(home_result_history_mean, d), COALESCE(away_result_history_mean, e), COALESCE(home_factor, f),
       COALESCE(draw_factor, g)
FROM r CROSS JOIN m WHERE split = 'test'
"""


def impute_similar_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Upcoming matches with each null training feature filled from the ``k`` most similar finished matches."""
    rows = staged(feature_rows(spark, folder).select("id", "split", *TRAINING_FEATURES))
    donors = complete_rows(rows.where(F.col("split") != "test"), TRAINING_FEATURES)
    return fill_from_neighbours(donors, rows.where(F.col("split") == "test"), TRAINING_FEATURES, k)
