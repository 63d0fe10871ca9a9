"""Change-run versioning (slowly changing dimension, type 2).

Rows of one entity, in delivery order, form a new version whenever their
tracked attributes differ from the previous row; exact repeats extend the
current version.  Each version is valid from the time of its first row until
the next version starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_runs(df: DataFrame, key_col: str, order_cols: Sequence[str],
                attribute_cols: Sequence[str], time_col: str) -> DataFrame:
    """Versions of each key, one row per maximal run of equal attributes.

    Output: the key, ``version`` (from 1), the attributes, ``valid_from``,
    ``valid_to`` (null for the last version) and ``is_current``.
    Attributes are compared exactly, with null equal to null.
    """
    ordered = Window.partitionBy(key_col).orderBy(*order_cols)
    attrs = F.struct(*[F.col(c) for c in attribute_cols])
    marked = (df.withColumn("_attrs", attrs)
                .withColumn("_prev", F.lag("_attrs").over(ordered))
                .withColumn("_starts", F.when(
                    F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_attrs")), 1)
                    .otherwise(0))
                .withColumn("version", F.sum("_starts").over(
                    ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
    starts = marked.where(F.col("_starts") == 1).select(
        key_col, "version", *attribute_cols, F.col(time_col).alias("valid_from"))
    by_version = Window.partitionBy(key_col).orderBy("version")
    return (starts
            .withColumn("valid_to", F.lead("valid_from").over(by_version))
            .withColumn("is_current", F.lead("version").over(by_version).isNull()))
