"""Rebuilt team histories and combined model probabilities."""

import datetime
import math

from pitchside.plans.histories import REBUILD_TEAM_HISTORY_SQL, rebuild_team_history
from pitchside.plans.stacking import stack_model_probas
from pitchside.schema import PROBA_SCHEMA, match_schema
from tests.conftest import assert_same_as_sql, data_root, duck


def test_rebuilt_history_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_as_sql(rebuild_team_history(spark, folder), REBUILD_TEAM_HISTORY_SQL, folder)


def test_history_is_joined_without_broadcasts(spark, small_dir, capsys):
    rebuild_team_history(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def write_matches(spark, folder, finished, upcoming):
    """Made-up matches of (id, home, away, day of January, ...)."""
    for name, rows, target in (("match_history", finished, True), ("match_upcoming", upcoming, False)):
        schema = match_schema(target)
        records = [{"id": i, "home_team_name": h, "away_team_name": a, "match_date": d and datetime.date(2020, 1, d), "is_cup": "True"} for i, h, a, d in rows]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema).write.parquet(f"{folder}/{name}.parquet")


def test_slots_skip_the_same_day_and_count_a_match_against_itself_once(spark, tmp_path):
    finished = [("1", "a", "b", 1), ("2", "a", "a", 2), ("10", "c", "a", 2), ("3", "a", "b", 3), ("4", "a", "b", None), ("3", "a", "b", 3)]
    write_matches(spark, tmp_path, finished, [("9", "a", "d", 3), ("8", "b", "a", None)])
    spark.createDataFrame([("1", "2-1"), ("10", "0 - 4"), ("2", "x")], "id string, score string").write.parquet(f"{tmp_path}/match_scores.parquet")
    got = {(r.dataset, r.id, r.side, r.slot): (r.match_date.day, r.is_play_home, r.goal, r.opponent_goal) for r in rebuild_team_history(spark, str(tmp_path)).collect()}
    latest = {1: (2, 1.0, None, None), 2: (2, 0.0, 4.0, 0.0), 3: (1, 1.0, 2.0, 1.0)}
    assert got == {
        **{("upcoming", "9", "home", k): v for k, v in latest.items()}, **{("history", "3", "home", k): v for k, v in latest.items()},
        ("history", "3", "away", 1): (1, 0.0, 1.0, 2.0), ("history", "10", "away", 1): latest[3],
        ("history", "2", "home", 1): latest[3], ("history", "2", "away", 1): latest[3]}


def test_combined_probabilities_beat_the_plain_average(spark):
    folder = f"{data_root()}/sf0.1"
    got = {r.id: r for r in stack_model_probas(spark, folder).collect()}
    want = duck(folder).execute("""
        SELECT p.id, COUNT(*), AVG(proba[1]), AVG(proba[2]), AVG(proba[3]), ANY_VALUE(m.target)
        FROM match_probas p LEFT JOIN (SELECT DISTINCT id, target FROM match_history) m ON p.id = m.id
        WHERE proba IS NOT NULL GROUP BY p.id""").fetchall()
    assert len(got) == len(want) and all(got[i].n_models == n for i, n, *_ in want)
    assert all(abs(r.home + r.draw + r.away - 1) < 1e-9 and min(r.home, r.draw, r.away) >= 0 for r in got.values())
    losses = [(-math.log(got[i][t]), -math.log({"home": h, "draw": d, "away": a}[t])) for i, _, h, d, a, t in want if t]
    assert len(losses) >= 4000
    learned, plain = map(sum, zip(*losses))
    assert learned < plain


def test_own_result_never_changes_the_own_row(spark, tmp_path):
    ids = [str(i) for i in range(60)]
    probas = [(i, "m", [0.5, 0.3, 0.2] if int(i) % 2 else [0.2, 0.3, 0.5]) for i in ids] + [("0", "n", None), ("x", "n", None), ("y", "n", [0.0, 0.0, 1.0])]
    spark.createDataFrame(probas, PROBA_SCHEMA).write.parquet(f"{tmp_path}/one/match_probas.parquet")
    spark.createDataFrame(probas, PROBA_SCHEMA).write.parquet(f"{tmp_path}/two/match_probas.parquet")
    targets = {i: ("home", "draw", "away")[int(i) * 7 % 3] for i in ids}
    rows = {}
    for name, changed in (("one", {}), ("two", {"5": "away" if targets["5"] != "away" else "home"})):
        spark.createDataFrame(list((targets | changed).items()), "id string, target string").write.parquet(f"{tmp_path}/{name}/match_history.parquet")
        rows[name] = {r.id: tuple(r) for r in stack_model_probas(spark, f"{tmp_path}/{name}").collect()}
    assert rows["one"].keys() == {*ids, "y"}
    assert all(abs(a - b) < 1e-9 for a, b in zip(rows["one"]["5"][1:], rows["two"]["5"][1:]))
    assert rows["one"] != rows["two"]
