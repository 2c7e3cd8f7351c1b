"""Helpers for quoting column names, hashing rows and blocking predicate pushdown."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting dots and escaping backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def row_hash(df: DataFrame, *extra_cols: Column) -> Column:
    """Return a 64-bit hash of all hashable columns and any `extra_cols`."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*map(column, hashable_cols), *extra_cols)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference, which repeats expensive parsing and time zone conversions. Filters on generator
    output are not pushed down, so a single-row generator acts as a barrier.
    """
    if not columns:
        return df
    new_values = F.struct(
        *(expr.alias(f"_new_{name}") for name, expr in columns.items())
    )
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select("*", F.inline(F.array(new_values))).selectExpr(
        *(
            f"`_new_{name}` AS `{name}`" if name in columns else f"`{name}`"
            for name in output_cols
        )
    )
