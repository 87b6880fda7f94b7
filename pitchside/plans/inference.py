"""Statistical queries: confidence intervals, stability tests, correlations and
feature selection."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators import features as feat
from pitchside.operators import stats
from pitchside.operators.missing import complete_rows, incomplete_rows
from pitchside.plans.build import feature_rows, run_key
from pitchside.plans.leagues import paired_league_factors
from pitchside.plans.sqlgen import SQL_FEATURE_ROWS, SQL_MOOD_ROWS
from pitchside.schema import FEATURES
from pitchside.sources.tables import distinct_by_id, finished_rows
from pitchside.workspace import checkpoint_dir, store_path

FACTORS = ("home_factor", "draw_factor")


def _mood_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = finished_rows(spark, folder, ["target", *feat.mood_inputs()])
    return distinct_by_id(feat.team_mood(rows), ["target", "home_history_mood_mean", "home_mood_diff"])


def mean_ci(spark: SparkSession, folder: str, confidence: float = 0.95) -> DataFrame:
    """Mean home mood difference per result with a t confidence interval."""
    rows = _mood_rows(spark, folder).where(F.col("target").isNotNull())
    return stats.mean_ci(rows, "home_mood_diff", ["target"], confidence)


MEAN_CI_SQL = f"""
SELECT target, COUNT(x) AS n, AVG(x) AS mean FROM (
  SELECT target, home_history_mood_mean - away_history_mood_mean AS x FROM ({SQL_MOOD_ROWS}))
WHERE target IS NOT NULL AND x IS NOT NULL GROUP BY target
"""


def _factor_diffs(spark: SparkSession, folder: str, digits: int | None) -> DataFrame:
    pairs = paired_league_factors(spark, folder)
    diffs = [
        F.struct(F.lit(f).alias("factor"), (F.col(f"{f}_tv") - F.col(f"{f}_tt")).alias("d"))
        for f in FACTORS
    ]
    long = pairs.select(F.inline(F.array(*diffs)))
    if digits is not None:
        long = long.withColumn("d", F.round("d", digits))
    return long


def paired_median_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution-free 95% interval for the median shift of each league factor
    between the training and validation periods (Walsh averages)."""
    diffs = _factor_diffs(spark, folder, None).cache()
    try:
        out = []
        for f in FACTORS:
            n, k, low, high = stats.paired_median_ci(diffs.where(F.col("factor") == f), "d")
            out.append((f, n, k, low, high))
    finally:
        diffs.unpersist()
    df = spark.createDataFrame(out, "factor string, n bigint, k bigint, low double, high double")
    return df.withColumns({"low": F.round("low", 3), "high": F.round("high", 3)})


def unpaired_median_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution-free 95% interval for the median gap in home mood between matches
    won at home and matches lost at home, over every pair."""
    rows = _mood_rows(spark, folder).cache()
    try:
        x = rows.where(F.col("target") == "home").select(F.col("home_history_mood_mean").alias("x"))
        y = rows.where(F.col("target") == "away").select(F.col("home_history_mood_mean").alias("y"))
        n, m, k, low, high = stats.unpaired_median_ci(x, y)
    finally:
        rows.unpersist()
    df = spark.createDataFrame([(n, m, k, low, high)], "n bigint, m bigint, k bigint, low double, high double")
    return df.withColumns({"low": F.round("low", 3), "high": F.round("high", 3)})


def factor_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk and Wilcoxon signed-rank tests of the league factor shifts between
    periods; ``shift_detected`` when the Wilcoxon p-value is below 0.05."""
    diffs = _factor_diffs(spark, folder, 4).cache()
    parts = []
    for f in FACTORS:
        d = diffs.where(F.col("factor") == f)
        sw = stats.shapiro_wilk(d, "d").select("n", "shapiro_w", "shapiro_p")
        wx = stats.signed_rank_test(d, "d").select("wilcoxon_stat", "wilcoxon_p")
        parts.append(_side_by_side(sw, wx, f))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "factor", "n", "shapiro_w", "shapiro_p", "wilcoxon_stat", "wilcoxon_p",
        (F.col("wilcoxon_p") < 0.05).alias("shift_detected"),
    )


def _side_by_side(one_row_a: DataFrame, one_row_b: DataFrame, factor: str) -> DataFrame:
    packed = one_row_b.select(F.struct(*one_row_b.columns).alias("s")).scalar()
    return one_row_a.select(
        F.lit(factor).alias("factor"), "*", *[packed.getField(c).alias(c) for c in one_row_b.columns]
    )


def _complete_train(spark: SparkSession, folder: str) -> DataFrame:
    rows = feature_rows(spark, folder).where(F.col("split") == "train")
    return complete_rows(rows, list(FEATURES))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between the nine built features on complete training rows."""
    return stats.correlation_long(_complete_train(spark, folder), list(FEATURES))


CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT * FROM ({SQL_FEATURE_ROWS}) WHERE split = 'train' AND home_mood_diff IS NOT NULL
           AND away_mood_diff IS NOT NULL AND home_history_mood_mean IS NOT NULL AND away_history_mood_mean IS NOT NULL
           AND home_result_history_mean IS NOT NULL AND away_result_history_mean IS NOT NULL
           AND home_factor IS NOT NULL AND draw_factor IS NOT NULL AND is_cup IS NOT NULL),
l AS (SELECT f.name AS feature, f.v AS v, rid FROM (
        SELECT row_number() OVER () AS rid,
               [struct_pack(name := 'home_mood_diff', v := home_mood_diff),
                struct_pack(name := 'away_mood_diff', v := away_mood_diff),
                struct_pack(name := 'home_history_mood_mean', v := home_history_mood_mean),
                struct_pack(name := 'away_history_mood_mean', v := away_history_mood_mean),
                struct_pack(name := 'home_result_history_mean', v := home_result_history_mean),
                struct_pack(name := 'away_result_history_mean', v := away_result_history_mean),
                struct_pack(name := 'home_factor', v := home_factor),
                struct_pack(name := 'draw_factor', v := draw_factor),
                struct_pack(name := 'is_cup', v := CAST(is_cup AS DOUBLE))] AS fs FROM r), UNNEST(fs) AS t(f))
SELECT a.feature, b.feature,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0 THEN
         CASE WHEN a.feature = b.feature THEN 1.0 ELSE covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END END
FROM l a JOIN l b ON a.rid = b.rid GROUP BY a.feature, b.feature
"""

SELECTION_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id_selection", T.StringType()),
        T.StructField("id_data", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("mutual_corr_max_treshold", T.DoubleType()),
        T.StructField(
            "anova",
            T.ArrayType(
                T.StructType(
                    [T.StructField("feature", T.StringType()), T.StructField("f_statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType())]
                )
            ),
        ),
        T.StructField("cols_to_remove", T.ArrayType(T.StringType())),
    ]
)


def select_features(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """ANOVA F and p of each built feature against the result, and removal of features
    correlated above ``threshold`` with an earlier feature.

    Checks that complete and incomplete rows add up to the input, and appends a
    selection record (id, build, time, threshold, F and p, removed features).
    """
    checkpoint_dir(spark)
    rows = feature_rows(spark, folder).where(F.col("split").isin("train", "valid")).cache()
    cols = ["target", *FEATURES]
    kept, dropped = complete_rows(rows, cols).count(), incomplete_rows(rows, cols).count()
    if kept + dropped != rows.count():
        raise AssertionError(f"complete ({kept}) + incomplete ({dropped}) != rows ({rows.count()})")
    # Several aggregates read these rows: checkpoint them once (short plans, and a
    # lost executor re-reads the checkpoint instead of rebuilding the features).
    used = complete_rows(rows, cols).checkpoint(eager=True)
    anova = stats.anova_f(used, list(FEATURES))
    removed = stats.prune_correlated(stats.correlation_long(used, list(FEATURES)), list(FEATURES), threshold)
    result = anova.join(removed, "feature", "left").select(
        "feature", "f_statistic", "p_value", F.coalesce("removed", F.lit(False)).alias("removed")
    )
    got = result.collect()
    order = {f: i for i, f in enumerate(FEATURES)}
    got.sort(key=lambda r: order[r["feature"]])
    record = spark.createDataFrame(
        [
            (
                str(uuid.uuid4()),
                run_key(folder, 0.80, 0.5, 6),
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                float(threshold),
                [(r["feature"], r["f_statistic"], r["p_value"]) for r in got],
                [r["feature"] for r in got if r["removed"]],
            )
        ],
        SELECTION_RECORD_SCHEMA,
    )
    record.write.mode("append").parquet(store_path(spark, "selection_runs"))
    rows.unpersist()
    return spark.createDataFrame(got, result.schema)
