"""Each query against the DuckDB SQL that states its result, on the smallest tables and on the odd
tables (nulls, repeated rows, repeated keys)."""

import pytest

from pitchside.plans import build, coaches, extras, features, inference, leagues, probas, profiling, runs, stored, streams
from tests.conftest import assert_same_as_sql

CASES = [
    (features.team_mood, features.TEAM_MOOD_SQL),
    (features.team_result_form, features.TEAM_RESULT_FORM_SQL),
    (features.league_factors, features.LEAGUE_FACTORS_SQL),
    (features.mood_outcome_table, features.MOOD_OUTCOME_TABLE_SQL),
    (features.mood_outcome_pivot, features.MOOD_OUTCOME_PIVOT_SQL),
    (features.result_form_medians, features.RESULT_FORM_MEDIANS_SQL),
    (profiling.score_outcome, profiling.SCORE_OUTCOME_SQL),
    (profiling.attach_scores, profiling.ATTACH_SCORES_SQL),
    (profiling.weekly_match_share, profiling.WEEKLY_MATCH_SHARE_SQL),
    (profiling.date_extent, profiling.DATE_EXTENT_SQL),
    (profiling.target_frequency, profiling.TARGET_FREQUENCY_SQL),
    (profiling.league_target_frequency, profiling.LEAGUE_TARGET_FREQUENCY_SQL),
    (profiling.top_leagues, profiling.TOP_LEAGUES_SQL),
    (profiling.coach_activity, profiling.COACH_ACTIVITY_SQL),
    (profiling.coach_club_partners, profiling.COACH_CLUB_PARTNERS_SQL),
    (profiling.team_overlap, profiling.TEAM_OVERLAP_SQL),
    (profiling.sample_matches, profiling.SAMPLE_MATCHES_SQL),
    (profiling.random_split, profiling.RANDOM_SPLIT_SQL),
    (profiling.mood_histograms_by_outcome, profiling.MOOD_HISTOGRAMS_BY_OUTCOME_SQL),
    (leagues.league_home_rate, leagues.LEAGUE_HOME_RATE_SQL),
    (leagues.league_rate_over_time, leagues.LEAGUE_RATE_OVER_TIME_SQL),
    (build.split_training_matches, build.SPLIT_TRAINING_MATCHES_SQL),
    (build.split_shares, build.SPLIT_SHARES_SQL),
    (build.build_feature_tables, build.BUILD_FEATURE_TABLES_SQL),
    (build.complete_row_report, build.COMPLETE_ROW_REPORT_SQL),
    (build.incomplete_matches, build.INCOMPLETE_MATCHES_SQL),
    (build.missing_value_report, build.MISSING_VALUE_REPORT_SQL),
    (build.feature_histogram, build.FEATURE_HISTOGRAM_SQL),
    (build.impute_features, build.IMPUTE_FEATURES_SQL),
    (probas.league_priors, probas.LEAGUE_PRIORS_SQL),
    (probas.score_baselines, probas.SCORE_BASELINES_SQL),
    (probas.predicted_outcomes, probas.PREDICTED_OUTCOMES_SQL),
    (probas.model_metrics, probas.MODEL_METRICS_SQL),
    (probas.fill_missing_probas, probas.FILL_MISSING_PROBAS_SQL),
    (probas.balanced_sample, probas.BALANCED_SAMPLE_SQL),
    (runs.latest_builds, runs.LATEST_BUILDS_SQL),
    (runs.latest_selections, runs.LATEST_SELECTIONS_SQL),
    (runs.run_records_by_build, runs.RUN_RECORDS_BY_BUILD_SQL),
    (runs.experiment_leaderboard, runs.EXPERIMENT_LEADERBOARD_SQL),
    (runs.top_candidates, runs.TOP_CANDIDATES_SQL),
    (runs.parameter_effects, runs.PARAMETER_EFFECTS_SQL),
    (runs.feature_importance_summary, runs.FEATURE_IMPORTANCE_SUMMARY_SQL),
    (inference.correlation_matrix, inference.CORRELATION_MATRIX_SQL),
    (streams.streaming_league_factors, features.LEAGUE_FACTORS_SQL),
    (streams.streaming_mood_outcome, features.MOOD_OUTCOME_TABLE_SQL),
    (extras.model_calibration, extras.MODEL_CALIBRATION_SQL),
    (extras.history_depth, extras.HISTORY_DEPTH_SQL),
    (extras.cup_result_shares, extras.CUP_RESULT_SHARES_SQL),
    (leagues.paired_league_factors, leagues.PAIRED_LEAGUE_FACTORS_SQL),
    (profiling.team_recent_matches, profiling.TEAM_RECENT_MATCHES_SQL),
    (profiling.history_null_profile, profiling.HISTORY_NULL_PROFILE_SQL),
    (build.feature_build_roundtrip, build.BUILD_FEATURE_TABLES_SQL),
    (coaches.coach_win_rate, coaches.COACH_WIN_RATE_SQL),
    (stored.upcoming_league_factors, stored.UPCOMING_LEAGUE_FACTORS_SQL),
    (stored.training_stages_roundtrip, stored.TRAINING_STAGES_ROUNDTRIP_SQL),
    (stored.prediction_stages_roundtrip, stored.PREDICTION_STAGES_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_small_tables(spark, small_dir, query, sql):
    assert_same_as_sql(query(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    assert_same_as_sql(query(spark, odd_dir), sql, odd_dir)


def test_ranked_league_trend_with_a_low_minimum(spark, small_dir):
    got = leagues.ranked_league_trend(spark, small_dir, min_matches=5)
    sql = leagues.RANKED_LEAGUE_TREND_SQL.replace("n >= 200", "n >= 5")
    assert_same_as_sql(got, sql, small_dir)


def test_league_home_rate_with_a_low_minimum(spark, small_dir):
    got = leagues.league_home_rate(spark, small_dir, min_matches=5)
    sql = leagues.LEAGUE_HOME_RATE_SQL.replace("n_matches >= 200", "n_matches >= 5")
    assert_same_as_sql(got, sql, small_dir)



def test_history_null_profile_counts(spark, odd_dir):
    from tests.conftest import duck

    got = {(r["dataset"], r["side"], r["field"], r["slot"]): (r["n_rows"], r["n_null"]) for r in profiling.history_null_profile(spark, odd_dir).collect()}
    assert len(got) == 360
    con = duck(odd_dir)
    n, nulls = con.execute(
        "SELECT COUNT(*), COUNT(*) FILTER (WHERE away_team_history_rating_7 IS NULL) FROM (SELECT DISTINCT * FROM match_history)"
    ).fetchone()
    assert got[("history", "away", "rating", 7)] == (n, nulls)
    n, nulls = con.execute(
        "SELECT COUNT(*), COUNT(*) FILTER (WHERE home_team_history_coach_10 IS NULL) FROM (SELECT DISTINCT * FROM match_upcoming)"
    ).fetchone()
    assert got[("upcoming", "home", "coach", 10)] == (n, nulls)
