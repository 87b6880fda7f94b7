"""Typed CSV scans and sinks for the raw match feed.

Columns are typed from a declared name-to-type dictionary in header order;
names the dictionary lacks are read as text rather than shifting later columns,
and the separator is honoured everywhere (also when the header is read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions import parse_cup_flag, parse_history_flag
from pitchside.schema import match_schema
from pitchside.workspace import staged

#: Holds a line that can't be read, while rows are sorted out.
BROKEN = "_broken_line"

# Names in the feed may carry trailing spaces that tell leagues apart; keep them.
# Null is written as a mark of its own, so that empty text stays empty text; an unquoted empty field also reads as null.
_KEEP_VALUES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": r"\N", "escape": '"'}


def declared_types(with_target: bool = True) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in match_schema(with_target).fields}


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line of the CSV file(s) at ``path``."""
    first = spark.read.option("header", False).option("sep", sep).csv(path).limit(1).collect()
    return [str(c).strip() for c in first[0]] if first else []


def build_schema(types: dict[str, T.DataType], columns: list[str]) -> T.StructType:
    """A nullable schema in ``columns`` order; unknown names become strings."""
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in columns])


def typed_csv_scan(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None, sep: str = ",") -> DataFrame:
    """Reads a CSV with a header, typing each column from ``types``."""
    cols = header_columns(spark, path, sep)
    schema = build_schema(types or declared_types(True), cols)
    reader = spark.read.schema(schema).options(header=True, sep=sep, dateFormat="yyyy-MM-dd", **_KEEP_VALUES)
    return reader.csv(path)


def match_ingest(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Typed scan of a raw match file, then the flag parsing of the feed in one
    projection: history ``is_*`` floats become booleans and ``is_cup`` becomes 0/1."""
    df = typed_csv_scan(spark, path, declared_types(True), sep)
    parsed = {c: parse_history_flag(c) for c in df.columns if "_team_history_is_" in c}
    if "is_cup" in df.columns:
        parsed["is_cup"] = parse_cup_flag("is_cup")
    return df.withColumns(parsed)


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrites a CSV folder, with a header. Partitions are kept: one file per task."""
    df.write.mode("overwrite").options(header=True, sep=sep, dateFormat="yyyy-MM-dd", **_KEEP_VALUES).csv(path)


def sorted_out(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Typed rows of the CSV at ``path``, and the lines (``value``) that are no such rows.

    A line is broken when it has too few or too many fields or a value that does not fit its column.
    """
    cols = header_columns(spark, path, sep)
    schema = build_schema(types or declared_types(True), cols).add(BROKEN, T.StringType())
    options = dict(header=True, sep=sep, dateFormat="yyyy-MM-dd", mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN, **_KEEP_VALUES)
    # Written once whole: a reader that needs only some columns does not look at the others' values.
    rows = staged(spark.read.schema(schema).options(**options).csv(path))
    return rows.where(F.col(BROKEN).isNull()).drop(BROKEN), rows.where(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("value"))


def scores_ingest(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    return typed_csv_scan(spark, path, {"id": T.StringType(), "score": T.StringType()}, sep).select("id", "score")


def split_ids(df: DataFrame, split: str) -> DataFrame:
    """Ids of one split, for a semi join."""
    return df.where(F.col("split") == split).select("id")
