"""Reusable data-quality checks.

Every check returns the rows that violate it, so a check passes when its
result is empty.  Row checks (not-NULL, range) are filters and keep the
offending rows whole; value checks (unique, accepted values, grain,
relationships) aggregate first, so the partial aggregation on each map task
collapses a hot value before the shuffle.  A check can be scoped to the rows
meeting a condition; rows where the condition is false or NULL are out of
scope.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _scope(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    cond = F.expr(where) if isinstance(where, str) else where
    return df.where(F.coalesce(cond, F.lit(False)))


def not_null(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Rows in scope whose ``column`` is NULL."""
    return _scope(df, where).where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact comparison), with ``n_rows``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def accepted_range(
    df: DataFrame, column: str, minimum, maximum, where: Column | str | None = None
) -> DataFrame:
    """Rows in scope whose non-NULL ``column`` lies outside ``[minimum, maximum]``."""
    c = F.col(column)
    return _scope(df, where).where(c.isNotNull() & ((c < minimum) | (c > maximum)))


def scoped(check: Callable[..., DataFrame], where: Column | str) -> Callable[..., DataFrame]:
    """``check`` restricted to the rows meeting ``where``."""

    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        return check(_scope(df, where), *args, **kwargs)

    return run


def composite_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations (no NULL part) held by two or more rows, with ``n_rows``."""
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows carrying each."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(keys, column, "left_anti")
    )


def row_count_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str],
    before_name: str = "rows_before", after_name: str = "rows_after",
) -> DataFrame:
    """Key combinations whose row count differs between two tables (NULL parts match NULL).

    Both tables are counted together, so that their keys are shuffled once and need no join.
    """
    counted = lambda df, b, a: df.select(*keys, F.lit(b).alias(before_name), F.lit(a).alias(after_name))
    return (
        counted(before, 1, 0).union(counted(after, 0, 1))
        .groupBy(*keys)
        .agg(F.sum(before_name).alias(before_name), F.sum(after_name).alias(after_name))
        .where(F.col(before_name) != F.col(after_name))
    )
