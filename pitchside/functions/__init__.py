"""Column expressions: parsing, rounding, calendar buckets, hashing and row-wise helpers.

Every function returns a ``Column`` built from Spark's own functions, so the work
stays inside whole-stage code generation and is safe under ANSI mode.
"""

from pitchside.functions.calendar import month_start, period_start, week_start
from pitchside.functions.numeric import (
    argmax_label,
    ratio_half_up,
    round_half_up,
    row_mean,
    seeded_hash,
)
from pitchside.functions.parsing import parse_cup_flag, parse_history_flag, parse_score

__all__ = [
    "argmax_label",
    "month_start",
    "parse_cup_flag",
    "parse_history_flag",
    "parse_score",
    "period_start",
    "ratio_half_up",
    "round_half_up",
    "row_mean",
    "seeded_hash",
    "week_start",
]
