"""The raw match feed, delivered as lines of text, as typed rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import parse_cup_flag, parse_history_flag
from pitchside.schema import match_schema
from pitchside.sources.csv_io import csv_sink, sorted_out
from pitchside.sources.months import read_months, write_by_month
from pitchside.sources.tables import finished_matches, read_match_history, read_table
from pitchside.workspace import store_path


def placed_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each record as an array of texts (``fields``), beside the place of every match column in it
    (``places``, -1 for a column that its file lacks) and the number of columns of its file (``width``)."""
    names = F.transform(F.split("header", ","), lambda name: F.trim(name))
    places = F.transform(F.array(*[F.lit(f.name) for f in match_schema(True).fields]), lambda name: F.array_position(names, name).cast("int") - 1)
    # Many files share a header, so places are worked out and joined once for each.
    headers = files.select("header").distinct().select(F.xxhash64("header").alias("key"), places.alias("places"), F.size(names).alias("width"))
    widest = headers.agg(F.max("width")).first()[0] or 1
    record = F.from_csv("line", ", ".join(f"_{i} string" for i in range(widest + 1)), {"escape": '"'})
    split = lines.select("line_id", "file_id", record.alias("record"))
    split = split.select("line_id", "file_id", F.array(*[F.col(f"record._{i}") for i in range(widest + 1)]).alias("fields"))
    return split.join(files.select("file_id", F.xxhash64("header").alias("key")), "file_id", "left").join(headers, "key", "left").drop("key")


def faulty_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records that break off early or hold values that do not fit their column.

    Returns ``line_id``, ``file_id``, ``missing`` (columns of the file behind the last field of the
    record that holds something, where the record has fewer fields than the file has columns) and
    ``misfits``, the names of the columns with a value that can't be read.
    """
    typed = [(i, f) for i, f in enumerate(match_schema(True).fields) if f.dataType.simpleString() != "string"]
    value = lambda i: F.get("fields", F.get("places", F.lit(i)))
    misfits = F.array_compact(F.array(*[F.when(value(i).isNotNull() & value(i).try_cast(f.dataType).isNull(), F.lit(f.name)) for i, f in typed]))
    # Fields stand between commas outside of quotes.
    commas = F.length(F.regexp_replace(F.regexp_replace("line", '"[^"]*"', ""), "[^,]", ""))
    found = placed_fields(files, lines).join(lines.select("line_id", (commas + 1).alias("held")), "line_id")
    found = found.select("line_id", "file_id", F.greatest(F.col("width") - F.col("held"), F.lit(0)).alias("missing"), misfits.alias("misfits"))
    return found.where("missing > 0 or size(misfits) > 0")


def typed_matches(files: DataFrame, lines: DataFrame) -> DataFrame:
    """A typed row for each delivered record, whatever the order of its file's columns.

    ``files`` has ``file_id`` and ``header``; ``lines`` has ``line_id``, ``file_id`` and ``line``.
    Returns ``line_id``, ``file_id`` and the match columns, with history flags as booleans and
    the cup flag as 0 or 1. Columns that a file lacks, fields that a record lacks and values
    that do not fit their type are null. Repeated deliveries are kept.
    """
    fields, placed = match_schema(True).fields, placed_fields(files, lines)
    typed = placed.select("line_id", "file_id", *[F.get("fields", F.get("places", F.lit(i))).try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])
    flags = {f.name: parse_history_flag(f.name) for f in fields if "_team_history_is_" in f.name}
    return typed.withColumns(flags | {"is_cup": parse_cup_flag("is_cup")})


def typed_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the raw feed as typed match rows."""
    return typed_matches(read_table(spark, folder, "feed_files"), read_table(spark, folder, "feed_lines"))


def feed_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the raw feed to send back: cut short, or with values that can't be read."""
    return faulty_records(read_table(spark, folder, "feed_files"), read_table(spark, folder, "feed_lines"))


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All finished matches, written as CSV and read back typed, so that other tools can take part in between.

    Null and empty text stay apart. Lines that can't be read as a match are written to ``broken``
    beside the CSV files and are not among the rows returned.
    """
    path = store_path(spark, "exchange", str(uuid.uuid4()))
    csv_sink(read_match_history(spark, folder), f"{path}/matches")
    matches, broken = sorted_out(spark, f"{path}/matches")
    broken.write.text(f"{path}/broken")
    return matches


CSV_ROUNDTRIP_SQL = "SELECT * FROM match_history"


def date_range_filter(spark: SparkSession, folder: str, start: str | None = "2020-04", end: str | None = "2020-09-15") -> DataFrame:
    """Finished matches from ``start`` to ``end``, both included; a month alone means its first day.

    Matches are stored by month, and only months inside the bounds are read again. A missing
    bound is open; matches without a date are left out.
    """
    path = store_path(spark, "matches-by-month", str(uuid.uuid4()))
    write_by_month(finished_matches(spark, folder, ["match_date", "league_id", "home_team_name", "away_team_name", "target"]), path)
    return read_months(spark, path, start, end)


DATE_RANGE_FILTER_SQL = """
SELECT DISTINCT id, match_date, league_id, home_team_name, away_team_name, target FROM match_history
WHERE match_date BETWEEN DATE '2020-04-01' AND DATE '2020-09-15'
"""
