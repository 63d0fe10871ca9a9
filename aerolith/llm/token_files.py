"""Token ids in binary files, with document boundaries in near-minimal space.

Documents are sorted by id and written as segments of some megabytes.  A segment
is one row of a Parquet table: the ids of its documents one after the other, two
or four bytes each, and where each document ends as an Elias-Fano sequence: the
low bits of every boundary packed side by side, the high bits in unary.  A select
on the unary bits gives any boundary back without a table of 64-bit offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from aerolith.session import work_dir

from .arrays import list_column
from .encoding import Encoder, default_tokenizer, tokenizer_definition

SORT_PARTITION_BYTES = 16 << 20


class EliasFano:
    """A non-decreasing sequence of integers: ``low_bits`` of each packed, the rest in unary."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.ones_until = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count = len(values)
        low_bits = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        high = np.zeros(int(values[-1] >> low_bits) + count if count else 0, np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        return cls(count, low_bits, np.packbits(low, bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``: the place of each one bit, less the ones before it, and the low bits."""
        index = np.asarray(index, np.int64)
        byte = np.searchsorted(self.ones_until, index, "right")
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        nth = index - (self.ones_until[byte] - np.bitwise_count(self.high[byte])) + 1
        place = byte * 8 + np.argmax(np.cumsum(bits, axis=1) >= nth[:, None], axis=1)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(np.int64) if self.low_bits else at
        return (place - index << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write them to ``path`` in ascending order of ``doc_id``.

    Every document ends with ``end_id``; a null text is empty and consists of that id alone.
    Rows with equal ids stay neighbours, and rows without an id come last.  Ids take two bytes
    if the vocabulary allows it.  The folder must not exist yet.
    """
    definition = tokenizer_definition(tokenizer)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SORT_PARTITION_BYTES))

    def encode(batches):
        encoder, number = Encoder.of(definition), TaskContext.get().partitionId() << 32
        kind = "<u2" if encoder.size <= 1 << 16 and end_id < 1 << 16 else "<u4"
        for batch in batches:
            for first, ids, offsets in encoder.encode(batch.column(1), end_id):
                ends = EliasFano.of(offsets[1:])
                count = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), list_column(batch.column(0).slice(first, count), np.array([0, count])),
                    pa.array([len(ids)]), pa.array([int(kind[-1])], pa.int32()), pa.array([ids.astype(kind).tobytes()]),
                    pa.array([ends.low_bits], pa.int32()), pa.array([ends.low.tobytes()]),
                    pa.array([ends.high.tobytes()])], schema.names)
                number += 1

    schema = StructType([StructField("segment", LongType()), StructField("doc_ids", ArrayType(docs.schema[doc_id].dataType)),
                         StructField("n_ids", LongType()), StructField("id_bytes", IntegerType()), StructField("ids", BinaryType()),
                         StructField("low_bits", IntegerType()), StructField("low", BinaryType()), StructField("high", BinaryType())])
    order = F.asc_nulls_last(doc_id)
    (docs.select(doc_id, text).repartitionByRange(partitions, order).sortWithinPartitions(order)
         .mapInArrow(encode, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``segment``, ``within`` (ids before it in the segment), ``doc_id``, ``ids``.

    ``with_starts`` adds up positions over all segments.  ``ids`` are unsigned 32-bit and little-endian, whatever their width in the files.
    """
    segments = spark.read.parquet(path)

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"])
                edge = np.append(0, ends.select(np.arange(ends.count)))
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                data = pa.Array.from_buffers(pa.large_binary(), ends.count, [
                    None, pa.py_buffer(edge.astype(np.int64) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["segment"]] * ends.count, pa.int64()),
                     pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(edge[:-1].astype(np.int64)), data.cast(pa.binary())],
                    ["segment", "doc_id", "within", "ids"])

    schema = StructType([StructField("segment", LongType()), StructField("doc_id", segments.schema["doc_ids"].dataType.elementType),
                         StructField("within", LongType()), StructField("ids", BinaryType())])
    return segments.mapInArrow(decode, schema)


def with_starts(found: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Replace ``segment`` and ``within`` by ``start``: the ids of all documents before each."""
    before = spark.read.parquet(path).select("segment", (F.sum("n_ids").over(
        Window.orderBy("segment")) - F.col("n_ids")).alias("before"))  # one small row per segment
    return found.join(before, "segment").withColumn("start", F.col("before") + F.col("within")).drop(
        "segment", "within", "before")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report where each one lies and its digest."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer or default_tokenizer())
    found = read_token_files(spark, path).select(
        "segment", "within", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return with_starts(found, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
