"""Per-group selection: top row, tied top rows and latest row per key.

``latest_per_key`` uses ``max_by`` over a struct ordering key instead of a
window: it is an ordinary aggregate, so Spark combines it map-side before the
shuffle and a key holding a large share of the rows never lands whole in one
task.  Windows are used where ties or ranks must be kept; Spark inserts a
partial group limit (``WindowGroupLimit``) before the exchange for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_per_group(df: DataFrame, group_cols: Sequence[str],
                  order_cols: Sequence[Column]) -> DataFrame:
    """The first row of each group under a total order (ties broken by the order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def ties_per_group(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Every row whose value equals the largest value of its group."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return (df.withColumn("_rk", F.rank().over(w))
              .where(F.col("_rk") == 1).drop("_rk"))


def latest_per_key(df: DataFrame, key_cols: Sequence[str],
                   order_cols: Sequence[str | Column],
                   value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ordering struct.

    ``order_cols`` are compared left to right; negate a numeric column to
    prefer its smallest value.  Ordering columns must be non-null.
    """
    order = F.struct(*[_col(c) for c in order_cols])
    values = F.struct(*[F.col(c) for c in value_cols])
    return (df.groupBy(*key_cols)
              .agg(F.max_by(values, order).alias("_v"))
              .select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))
