"""Row filters, null-aware splits, per-key selection, unpivot and explode."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliospark.functions.columns import not_in_keep_null


def delete_rows_by_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; null rows stay."""
    return df.where(not_in_keep_null(F.col(column), values))


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns that exist, in the order given; names the
    frame lacks are skipped instead of failing (a lenient projection for
    files whose column set varies by delivery)."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows where column is null, rows where it is not) over one plan."""
    return df.where(F.col(column).isNull()), df.where(F.col(column).isNotNull())


def label_null_split(df: DataFrame, column: str, part: str = "part") -> DataFrame:
    """Tag every row 'null' / 'not_null' by ``column`` (one pass, no union)."""
    return df.withColumn(part, F.when(F.col(column).isNull(), "null").otherwise("not_null"))


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key. Used where equal keys are exact
    copies of one record (re-delivered rows)."""
    return df.dropDuplicates(list(keys))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 *, largest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order``.

    Expressed as ``max_by``/``min_by`` of the whole row in a hash aggregate,
    so partial aggregation runs before the shuffle and a hot key costs one
    partial row per task instead of a sorted window partition. Null keys
    form one group, like any other value.
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*order)
    pick = F.max_by(row, rank) if largest else F.min_by(row, rank)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def unpivot_keys(df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str],
                 key_name: str) -> DataFrame:
    """Turn several key columns into rows (first normal form); rows whose key
    is null are dropped, duplicates are kept."""
    n = len(key_columns)
    pairs = ", ".join(f"`{c}`" for c in key_columns)
    stacked = df.selectExpr(*[f"`{v}`" for v in value_columns],
                            f"stack({n}, {pairs}) as (`{key_name}`)")
    return stacked.where(F.col(key_name).isNotNull()).select(key_name, *value_columns)


def explode_delimited(df: DataFrame, column: str, sep: str) -> DataFrame:
    """One row per part of a delimited string (a null string keeps one null
    row). ``sep`` is literal text, not a pattern."""
    import re
    pattern = re.escape(sep)
    return df.withColumn(column, F.explode_outer(F.split(F.col(column), pattern)))
