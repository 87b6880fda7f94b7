"""Column and row helpers: family selection, renames, date ranges, shapes, vectors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.schema import HISTORY_FIELD_NAMES, history_columns


def history_family_select(df: DataFrame, families: Sequence[str], keep: bool = True) -> DataFrame:
    """Keeps (or drops) whole history families, e.g. ``["rating", "goal"]``."""
    unknown = set(families) - set(HISTORY_FIELD_NAMES)
    if unknown:
        raise ValueError(f"unknown history fields: {sorted(unknown)}")
    chosen = set(history_columns(tuple(families)))
    history = set(history_columns())
    if keep:
        return df.select(*[c for c in df.columns if c not in history or c in chosen])
    return df.select(*[c for c in df.columns if c not in chosen])


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def numeric_feature_select(df: DataFrame, keep: Sequence[str], subset: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns, then the numeric (and boolean) members of ``subset`` (default
    all columns), in input order."""
    pool = list(subset) if subset is not None else df.columns
    numeric = [f.name for f in df.schema.fields if f.name in pool and f.name not in keep and isinstance(f.dataType, _NUMERIC)]
    return df.select(*[c for c in keep if c in df.columns], *numeric)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def append_suffix(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in columns})


def as_date(bound: str | dt.date | None) -> dt.date | None:
    """A bound as a date."""
    if bound is None or isinstance(bound, dt.date):
        return bound
    text = str(bound)
    # A month such as "2020-04" means its first day.
    return dt.date.fromisoformat(text + "-01" if len(text) == 7 else text[:10])


def date_range_filter(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col <= end``; absent bounds are open, null dates drop out.

    Bounds are date literals, so the comparison reaches the parquet scan.
    """
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(as_date(end)))
    return df.where(cond)


def table_shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns)."""
    return df.count(), len(df.columns)


def round_columns(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """Half-up rounding of several columns in one projection; 0 digits give whole numbers."""
    return df.withColumns({c: F.round(F.col(c), digits) for c in columns})


def vector_to_columns(df: DataFrame, vector_col: str, names: Sequence[str]) -> DataFrame:
    """One named column per vector element."""
    arr = vector_to_array(F.col(vector_col))
    return df.withColumns({n: F.get(arr, i) for i, n in enumerate(names)})


def union_splits(train: DataFrame, valid: DataFrame) -> DataFrame:
    return train.unionByName(valid)


def distinct_by_key(df: DataFrame, keys: Sequence[str], order_col: str | None = None) -> DataFrame:
    """One row per key; with ``order_col`` the survivor is the row with its smallest value."""
    if order_col is None:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_s"))
    return picked.select(*keys, "_s.*")


def category_order(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Sorted by the position of ``col`` in ``order``; values not listed come last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)), F.col(col))


def split_members(matches: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Matches whose id is in ``ids`` (a semi join: no columns added, no duplicates)."""
    return matches.join(ids.select(key), key, "left_semi")
