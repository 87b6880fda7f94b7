"""Helpers that spell out the slot-wise expressions of the feature SQL.

The SQL beside each query states its result for DuckDB; the mood and form
features repeat the same expression for ten slots, which these helpers expand.
"""

from __future__ import annotations

from pitchside.schema import HISTORY_SLOTS


def sql_mood_mean(side: str, slots: int = HISTORY_SLOTS) -> str:
    edges = [
        f"(CAST({side}_team_history_rating_{i} AS DOUBLE) - CAST({side}_team_history_opponent_rating_{i} AS DOUBLE))"
        for i in range(1, slots + 1)
    ]
    total = " + ".join(f"COALESCE({e}, 0.0)" for e in edges)
    count = " + ".join(f"(CASE WHEN {e} IS NULL THEN 0 ELSE 1 END)" for e in edges)
    return f"(({total}) / NULLIF(CAST(({count}) AS DOUBLE), 0.0))"


def sql_form_mean(side: str, slots: int = HISTORY_SLOTS) -> str:
    terms = [
        f"COALESCE(SIGN(CAST({side}_team_history_goal_{i} AS DOUBLE) - CAST({side}_team_history_opponent_goal_{i} AS DOUBLE)), 0.0)"
        for i in range(1, slots + 1)
    ]
    return f"(({' + '.join(terms)}) / {float(slots)})"


def sql_mood_category(diff: str, threshold: float = 0.5) -> str:
    return (
        f"(CASE WHEN ABS({diff}) < {threshold} THEN 'NEUTRAL' WHEN {diff} > 0 THEN 'OPTIMISTIC' "
        f"WHEN {diff} < 0 THEN 'PESSIMISTIC' END)"
    )


def sql_ratio_half_up(num: str, den: str, digits: int = 4) -> str:
    """Exact half-up rounding of a ratio of non-negative integers."""
    scale = 10**digits
    return f"(CAST(((2 * {scale} * ({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / {float(scale)})"


SQL_MOOD_ROWS = f"""
  SELECT id, target, league_id, match_date,
         {sql_mood_mean('home')} AS home_history_mood_mean,
         {sql_mood_mean('away')} AS away_history_mood_mean
  FROM (SELECT DISTINCT * FROM match_history)
"""


def sql_cup_flag(col: str = "is_cup") -> str:
    """Spark's text-to-boolean cast, as 0 / 1 / null."""
    v = f"lower(trim({col}))"
    return f"(CASE WHEN {v} IN ('t', 'true', 'y', 'yes', '1') THEN 1 WHEN {v} IN ('f', 'false', 'n', 'no', '0') THEN 0 END)"


SQL_SPLIT = """
  WITH m AS (SELECT DISTINCT id, match_date FROM match_history WHERE id IN (SELECT id FROM match_scores)),
  w AS (SELECT CAST(date_trunc('week', match_date) AS DATE) AS week, COUNT(*) AS n FROM m
        WHERE match_date IS NOT NULL GROUP BY 1),
  c AS (SELECT week, CAST(SUM(n) OVER (ORDER BY week) AS DOUBLE) / SUM(n) OVER () AS rel FROM w),
  k AS (SELECT MIN(week) AS cutoff FROM c WHERE rel > 0.8)
  SELECT id, CASE WHEN match_date < cutoff THEN 'train' WHEN match_date >= cutoff THEN 'valid' END AS split, cutoff
  FROM m CROSS JOIN k
"""


def _sql_feature_source(table: str, target: str) -> str:
    return f"""
  SELECT DISTINCT id, {target} AS target, home_team_name, away_team_name, match_date, league_name, league_id,
         {sql_mood_mean('home')} AS hm, {sql_mood_mean('away')} AS am,
         {sql_form_mean('home')} AS hf, {sql_form_mean('away')} AS af,
         {sql_cup_flag()} AS is_cup
  FROM {table}"""


SQL_FEATURE_ROWS = f"""
  WITH s AS ({SQL_SPLIT}),
  h AS ({_sql_feature_source('match_history', 'target')}),
  u AS ({_sql_feature_source('match_upcoming', 'CAST(NULL AS VARCHAR)')}),
  lf AS (
    SELECT league_id,
           CASE WHEN hw > 0 THEN {sql_ratio_half_up('hw', 'n')} END AS home_factor,
           CASE WHEN dw > 0 THEN {sql_ratio_half_up('dw', 'n')} END AS draw_factor
    FROM (SELECT league_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE target = 'home') AS hw,
                 COUNT(*) FILTER (WHERE target = 'draw') AS dw
          FROM (SELECT DISTINCT h.id, h.league_id, h.target FROM h JOIN s ON h.id = s.id WHERE s.split = 'train')
          WHERE league_id IS NOT NULL GROUP BY league_id)
    WHERE n >= 6
  ),
  rows AS (
    SELECT h.*, s.split FROM h JOIN s ON h.id = s.id WHERE s.split IS NOT NULL
    UNION ALL
    SELECT u.*, 'test' AS split FROM u
  )
  SELECT r.id, r.split, r.target, r.home_team_name, r.away_team_name, r.match_date, r.league_name, r.league_id,
         r.hm - r.am AS home_mood_diff, -(r.hm - r.am) AS away_mood_diff,
         r.hm AS home_history_mood_mean, r.am AS away_history_mood_mean,
         r.hf AS home_result_history_mean, r.af AS away_result_history_mean,
         lf.home_factor, lf.draw_factor, r.is_cup
  FROM rows r LEFT JOIN lf ON r.league_id = lf.league_id
"""

SQL_NULL_FEATURES = " + ".join(
    f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    for c in (
        "home_mood_diff", "away_mood_diff", "home_history_mood_mean", "away_history_mood_mean",
        "home_result_history_mean", "away_result_history_mean", "home_factor", "draw_factor", "is_cup",
    )
)
