"""Team-form and league features computed from the flattened history slots.

All per-match features are projections over the slot columns of the same row,
so they add no shuffle and no Python; league factors are one grouped aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import parse_cup_flag, ratio_half_up, row_mean
from pitchside.schema import HISTORY_SLOTS, SIDES, history_col

MOOD_COLUMNS = (
    "home_history_mood_mean",
    "away_history_mood_mean",
    "home_mood_diff",
    "away_mood_diff",
    "home_mood",
    "away_mood",
)
FORM_COLUMNS = ("home_result_history_mean", "away_result_history_mean")


def mood_inputs(slots: int = HISTORY_SLOTS) -> list[str]:
    """History columns that the mood features read."""
    return [
        history_col(side, field, i)
        for side in SIDES
        for field in ("rating", "opponent_rating")
        for i in range(1, slots + 1)
    ]


def form_inputs(slots: int = HISTORY_SLOTS) -> list[str]:
    """History columns that the result-form features read."""
    return [
        history_col(side, field, i)
        for side in SIDES
        for field in ("goal", "opponent_goal")
        for i in range(1, slots + 1)
    ]


def rating_edges(side: str, slots: int = HISTORY_SLOTS) -> list[Column]:
    """Per slot, the side's rating minus its opponent's, in double; null if either is."""
    return [
        F.col(history_col(side, "rating", i)).cast("double")
        - F.col(history_col(side, "opponent_rating", i)).cast("double")
        for i in range(1, slots + 1)
    ]


def mood_category(diff: Column, threshold: float) -> Column:
    """NEUTRAL within the threshold, else OPTIMISTIC above zero, PESSIMISTIC below; null stays null."""
    return (
        F.when(F.abs(diff) < F.lit(threshold), F.lit("NEUTRAL"))
        .when(diff > 0, F.lit("OPTIMISTIC"))
        .when(diff < 0, F.lit("PESSIMISTIC"))
    )


def team_mood(df: DataFrame, threshold: float = 0.5, slots: int = HISTORY_SLOTS) -> DataFrame:
    """Adds each side's mean rating edge, the signed difference between sides and a mood.

    ``{side}_history_mood_mean`` is the mean of the non-null slot edges;
    ``home_mood_diff`` is home minus away and ``away_mood_diff`` its negation;
    ``{side}_mood`` classifies the side's diff against ``threshold``.
    """
    means = {f"{side}_history_mood_mean": row_mean(rating_edges(side, slots)) for side in SIDES}
    df = df.withColumns(means)
    diff = F.col("home_history_mood_mean") - F.col("away_history_mood_mean")
    df = df.withColumns({"home_mood_diff": diff, "away_mood_diff": -diff})
    return df.withColumns(
        {
            "home_mood": mood_category(F.col("home_mood_diff"), threshold),
            "away_mood": mood_category(F.col("away_mood_diff"), threshold),
        }
    )


def slot_results(side: str, slots: int = HISTORY_SLOTS) -> list[Column]:
    """Per slot: 1 for a win, -1 for a loss, 0 for a draw, an empty slot or a missing goal."""
    return [
        F.coalesce(
            F.signum(
                F.col(history_col(side, "goal", i)).cast("double")
                - F.col(history_col(side, "opponent_goal", i)).cast("double")
            ),
            F.lit(0.0),
        )
        for i in range(1, slots + 1)
    ]


def team_result_form(df: DataFrame, slots: int = HISTORY_SLOTS) -> DataFrame:
    """Adds ``{side}_result_history_mean``: the slot results summed and divided by ``slots``.

    Missing slots count as draws, so the value is never null.
    """
    return df.withColumns(
        {
            f"{side}_result_history_mean": reduce(lambda a, b: a + b, slot_results(side, slots))
            / F.lit(float(slots))
            for side in SIDES
        }
    )


def with_cup_flag(df: DataFrame, col: str = "is_cup") -> DataFrame:
    """Replaces the cup flag text with 0, 1 or null."""
    return df.withColumn(col, parse_cup_flag(col))


def league_factors(
    matches: DataFrame,
    n_matches_min: int = 1,
    league_col: str = "league_id",
    target_col: str = "target",
) -> DataFrame:
    """Per league: matches, home-win share and draw share (half up to 4 decimals).

    ``matches`` must hold one row per match. Matches with a null league are left out.
    A league with no home win (no draw) gets a null home (draw) factor, not 0.
    One partial aggregate per task, so a league holding a third of all rows costs
    no more than any other.
    """
    target = F.col(target_col)
    agg = (
        matches.where(F.col(league_col).isNotNull())
        .groupBy(league_col)
        .agg(
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if(target == "home").alias("_home"),
            F.count_if(target == "draw").alias("_draw"),
        )
        .where(F.col("n_matches") >= F.lit(n_matches_min))
    )
    return agg.select(
        league_col,
        "n_matches",
        ratio_half_up(F.nullif(F.col("_home"), F.lit(0)), "n_matches", 4).alias("home_factor"),
        ratio_half_up(F.nullif(F.col("_draw"), F.lit(0)), "n_matches", 4).alias("draw_factor"),
    )
