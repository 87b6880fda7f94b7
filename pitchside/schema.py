"""Column names and declared schemas of the match tables.

Match tables are wide: ten base columns, then ``{side}_team_history_{field}_{slot}``
for two sides, nine fields and ten slots (slot 1 is the most recent match).
"""

from __future__ import annotations

from pyspark.sql import types as T

SIDES = ("home", "away")
HISTORY_SLOTS = 10

# History fields in stored order, with the type each is stored as.
HISTORY_FIELDS = (
    ("match_date", T.DateType()),
    ("is_play_home", T.FloatType()),
    ("is_cup", T.FloatType()),
    ("goal", T.FloatType()),
    ("opponent_goal", T.FloatType()),
    ("rating", T.FloatType()),
    ("opponent_rating", T.FloatType()),
    ("coach", T.StringType()),
    ("league_id", T.StringType()),
)
HISTORY_FIELD_NAMES = tuple(name for name, _ in HISTORY_FIELDS)

BASE_COLUMNS = (
    ("id", T.StringType()),
    ("home_team_name", T.StringType()),
    ("away_team_name", T.StringType()),
    ("home_team_coach_id", T.StringType()),
    ("away_team_coach_id", T.StringType()),
    ("league_id", T.StringType()),
    ("league_name", T.StringType()),
    ("match_date", T.DateType()),
    ("is_cup", T.StringType()),
    ("target", T.StringType()),
)

# Outcome labels in training-index order: home 0, draw 1, away 2.
LABELS = ("home", "draw", "away")

# The nine model features of a feature build, in build order.
FEATURES = (
    "home_mood_diff",
    "away_mood_diff",
    "home_history_mood_mean",
    "away_history_mood_mean",
    "home_result_history_mean",
    "away_result_history_mean",
    "home_factor",
    "draw_factor",
    "is_cup",
)

# The seven features used for model training (the nine less away_mood_diff and is_cup).
TRAINING_FEATURES = (
    "home_mood_diff",
    "home_history_mood_mean",
    "away_history_mood_mean",
    "home_result_history_mean",
    "away_result_history_mean",
    "home_factor",
    "draw_factor",
)

# Identity columns carried by a feature table ahead of the features.
FEATURE_IDENTITY = (
    "id",
    "split",
    "target",
    "home_team_name",
    "away_team_name",
    "match_date",
    "league_name",
    "league_id",
)


def history_col(side: str, field: str, slot: int) -> str:
    """Name of one history column, e.g. ``home_team_history_rating_3``."""
    return f"{side}_team_history_{field}_{slot}"


def history_family(side: str, field: str, slots: int = HISTORY_SLOTS) -> list[str]:
    """All slot columns of one history field for one side."""
    return [history_col(side, field, i) for i in range(1, slots + 1)]


def history_columns(families: tuple[str, ...] | None = None) -> list[str]:
    """History columns in stored order, optionally only the named fields."""
    keep = HISTORY_FIELD_NAMES if families is None else families
    return [
        history_col(side, field, i)
        for side in SIDES
        for field in HISTORY_FIELD_NAMES
        if field in keep
        for i in range(1, HISTORY_SLOTS + 1)
    ]


def match_schema(with_target: bool = True) -> T.StructType:
    """Declared schema of a match table; every field is nullable."""
    fields = [
        T.StructField(name, dtype, True)
        for name, dtype in BASE_COLUMNS
        if with_target or name != "target"
    ]
    types = dict(HISTORY_FIELDS)
    for side in SIDES:
        for field in HISTORY_FIELD_NAMES:
            for i in range(1, HISTORY_SLOTS + 1):
                fields.append(T.StructField(history_col(side, field, i), types[field], True))
    return T.StructType(fields)


SCORE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("score", T.StringType(), True)]
)

PROBA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("model_id", T.StringType(), True),
        T.StructField("proba", T.ArrayType(T.DoubleType(), True), True),
    ]
)
