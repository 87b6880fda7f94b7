"""Typed rows from lines of the raw feed. All records are made up for the tests."""

import datetime as dt

from pyspark.sql import types as T

from pitchside.plans.ingest import (
    CSV_ROUNDTRIP_SQL,
    DATE_RANGE_FILTER_SQL,
    csv_roundtrip,
    date_range_filter,
    faulty_records,
    typed_match_ingest,
    typed_matches,
)
from pitchside.sources.csv_io import sorted_out
from pitchside.sources.tables import read_table
from tests.conftest import assert_same_as_sql


def ingest(spark, headers, lines):
    files = spark.createDataFrame(list(enumerate(headers)), "file_id long, header string")
    rows = [(i, file_id, line) for i, (file_id, line) in enumerate(lines)]
    found = typed_matches(files, spark.createDataFrame(rows, "line_id long, file_id long, line string"))
    return {r["line_id"]: r for r in found.collect()}


def test_columns_are_found_by_name_and_typed(spark):
    headers = [
        "id,target,home_team_name,match_date,is_cup,home_team_history_is_cup_1,home_team_history_rating_1",
        "venue,home_team_history_rating_1,home_team_name,id",
    ]
    got = ingest(spark, headers, [
        (0, '7,home,"Red ""Stars"", North ",2020-04-18 15:30:00,True,1.0,6.5'),
        (1, "Old Park,7.25,Blues,8"),
    ])
    first, second = got[0], got[1]
    assert first["home_team_name"] == 'Red "Stars", North '
    assert (first["id"], first["target"], first["match_date"]) == ("7", "home", dt.date(2020, 4, 18))
    assert (first["is_cup"], first["home_team_history_is_cup_1"], first["home_team_history_rating_1"]) == (1, True, 6.5)
    assert (second["id"], second["home_team_name"], second["home_team_history_rating_1"]) == ("8", "Blues", 7.25)
    assert second["target"] is None and second["match_date"] is None


def test_junk_missing_and_broken_off_values_are_null(spark):
    got = ingest(spark, ["id,match_date,home_team_history_rating_1,target"], [(0, "1,unknown,n/a,draw"), (0, "2,2020-01-02"), (0, "3,,,"), (5, "4,a,b,c")])
    assert (got[0]["match_date"], got[0]["home_team_history_rating_1"], got[0]["target"]) == (None, None, "draw")
    assert (got[1]["match_date"], got[1]["target"]) == (dt.date(2020, 1, 2), None)
    assert (got[2]["id"], got[2]["match_date"], got[2]["target"]) == ("3", None, None)
    assert got[3]["id"] is None  # its file is not listed


def test_every_record_of_the_feed_gives_one_row(spark, small_dir):
    got = typed_match_ingest(spark, small_dir)
    assert got.count() == read_table(spark, small_dir, "feed_lines").count()
    assert got.where("id is null").count() == 0
    assert got.where("match_date is not null").count() > 0.9 * got.count()


def test_faulty_records_are_listed_with_their_faults(spark):
    header = "id,match_date,home_team_name,home_team_history_rating_1," + ",".join(f"extra{i}" for i in range(300)) + ",target"
    full = "," * 300
    files = spark.createDataFrame([(0, header), (1, "id,match_date,target")], "file_id long, header string")
    lines = [(0, 0, f'1,2020-01-02,"Reds, ""North""",6.5{full},home'), (1, 0, f"2,unknown,Blues,n/a{full},draw"), (2, 1, "3,2020-01-02"), (3, 1, "4,,"), (4, 1, "5,?")]
    lines = spark.createDataFrame(lines, "line_id long, file_id long, line string")
    got = {r.line_id: (r.missing, list(r.misfits)) for r in faulty_records(files, lines).collect()}
    assert got == {1: (0, ["match_date", "home_team_history_rating_1"]), 2: (1, []), 4: (1, ["match_date"])}
    # The last of more than 300 columns is read too.
    assert {r.line_id: r.target for r in typed_matches(files, lines).collect()} == {0: "home", 1: "draw", 2: None, 3: None, 4: None}


def test_matches_survive_the_way_through_csv(spark, small_dir):
    assert_same_as_sql(csv_roundtrip(spark, small_dir), CSV_ROUNDTRIP_SQL, small_dir)


def test_broken_lines_are_set_apart(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,n,name\n1,2,"a, b"\n2,many,c\n3\n4,,""\n')
    good, broken = sorted_out(spark, str(tmp_path / "x.csv"), {"id": T.StringType(), "n": T.IntegerType(), "name": T.StringType()})
    assert sorted(map(tuple, good.collect())) == [("1", 2, "a, b"), ("4", None, "")]
    assert sorted(r.value for r in broken.collect()) == ["2,many,c", "3"]


def test_only_months_inside_the_bounds_are_read(spark, small_dir):
    found = date_range_filter(spark, small_dir)
    assert_same_as_sql(found, DATE_RANGE_FILTER_SQL, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    everything = date_range_filter(spark, small_dir, None, None)
    assert everything.where("match_date is null").isEmpty() and everything.count() > found.count() > 0
