"""Shards along a Hilbert curve, so that files can be skipped by several columns at once.

Each metadata column is quantised into a few cells.  The cells of all columns form a
grid, and the Hilbert curve visits it so that neighbours on the curve are neighbours
in every dimension.  Rows sorted by their place on the curve are cut into runs of
equal size: a filter on any of the columns then concerns few shards and few row
groups.  To learn the shards alone, pass identifiers and metadata without the texts.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aerolith.session import checkpoint_root

BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column for each dimension).

    From the highest bit down, each cell's coordinates are mirrored and swapped into the
    orientation that the curve has there; Gray-decoding the result gives the place.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            flip = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    place = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= axis >> bit & 1
            place = place << 1 | parity
    return place


def _numbers(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """For each column a number in the order of its values.

    All texts between the smallest and the largest begin with what these two share, so
    the six bytes that follow tell them apart.
    """
    others = [c for c in dimensions if not isinstance(docs.schema[c].dataType, NumericType)]
    as_bytes = {c: F.col(c).cast("string").cast("binary") for c in others}
    ends = docs.agg(*[f(as_bytes[c]) for c in others for f in (F.min, F.max)]).first() if others else []
    shared = {c: len(commonprefix([bytes(x or b"") for x in ends[2 * i:2 * i + 2]])) for i, c in enumerate(others)}
    return [F.conv(F.rpad(F.hex(F.substring(as_bytes[c], shared[c] + 1, 6)), 12, "0"), 16, 10).cast("double")
            if c in shared else F.col(c).cast("double") for c in dimensions]


def shard_along_curve(docs: DataFrame, dimensions: list[str], shards: int, tie: str = "doc_id") -> DataFrame:
    """Deal rows into ``shards`` runs of the curve whose row counts are at most one apart.

    Adds ``curve`` (place on the curve), ``shard`` and ``slot`` (place in the shard, without
    gaps); input columns of those names are replaced.  Every column is cut at its quantiles, so
    neighbouring cells hold neighbouring values.  Rows of one cell are ordered by ``tie``,
    so a cell of any size is cut like the others.  Nulls share the last cell.  An empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("curve", "shard", "slot")
    numbers = _numbers(docs, dimensions)
    quantiles = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    edges = [e or [] for e in docs.agg(*[F.percentile_approx(n, quantiles) for n in numbers]).first()]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(edge, values[c].to_numpy(np.float64, na_value=np.nan)) for edge, c in zip(edges, values)]
        return pd.Series(hilbert_index(np.column_stack(cells), BITS))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id: the partition in the high bits, the row's place in it in the low 33.
    placed = (docs.withColumn("curve", place(F.struct(*[n.alias(f"c{i}") for i, n in enumerate(numbers)])))
                  .repartitionByRange(partitions, "curve", tie)
                  .sortWithinPartitions("curve", tie)
                  .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # one row per partition
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    total = placed.count()
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
                  .withColumn("_rank", rank)
                  .withColumn("shard", F.expr(f"int(_rank * {shards} div {max(total, 1)})"))
                  .withColumn("slot", F.col("_rank") - F.expr(f"(shard * {total} + {shards - 1}) div {shards}"))
                  .select(*docs.columns, "curve", "shard", "slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of ``shard_along_curve`` into one folder per shard, sorted along the curve.

    The rows already lie along the curve, so they are not shuffled again, and a large shard is
    written by several tasks.  Repeated and missing ids make no difference.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharding_job(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Per document: its size, its text's digest and its place in one of the shards."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_along_curve(rows, ["lang", "source", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
