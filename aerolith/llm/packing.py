"""Pack token sequences of a fixed size with little waste, for corpora of any size.

Only the lengths of the pieces decide how well they pack, and there are at most
as many lengths as tokens in a sequence.  So the packing is planned on the counts
of each length: per sequence, a subset-sum search over bitsets finds the fullest
feasible combination of the lengths at hand (minimum bin slack), which is then
taken out as often as the counts allow.  The plan is a short list of
combinations, however many documents there are; every task places its own
pieces by it.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerolith.session import checkpoint_root

from .encoding import Encoder, default_tokenizer, tokenizer_definition

_PIECES = "piece int, start long, length int, ids binary"


def cut_into_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (unsigned 32-bit, little-endian).  Each document ends with
    ``end_id``; a null text is empty and consists of that id alone.  Only documents longer
    than ``size`` are cut, so that every piece but the first is full.
    """
    definition = tokenizer_definition(tokenizer)

    def cut(batches):
        encoder = Encoder.of(definition)
        for batch in batches:
            for first, ids, offsets in encoder.encode(batch.column(1), end_id):
                count = np.diff(offsets)
                pieces = -(-count // size)
                row = np.repeat(np.arange(len(count)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = count - (pieces - 1) * size
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * size)
                length = np.where(piece == 0, head[row], size)
                edge = np.append(offsets[row] + start, len(ids)).astype(np.int64) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(edge), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(piece.astype(np.int32)),
                     pa.array(start.astype(np.int64)), pa.array(length.astype(np.int32)), data.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType)])
    for column in _PIECES.split(", "):
        name, kind = column.split()
        schema = schema.add(name, {"int": "integer"}.get(kind, kind))
    return docs.select(doc_id, text).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that leaves the least of ``room`` unused.

    Lengths are tried from long to short.  Bit s of a set tells whether the total s can be
    reached; the sets before each step lead back from the best total to its lengths.
    """
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= (reach << length * take) & ((2 << room) - 1)
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, lengths in each) until every piece has its place.

    Each combination holds the longest length left, completed as fully as possible.
    """
    left, found = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        chosen = fullest({k: v for k, v in rest.items() if v and k <= size - longest}, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        found.append((times, chosen))
    return found


def _places(found: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, sequences, first sequence, offset), sorted: where pieces of each rank go."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, chosen in found:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = 1024, length: str = "length") -> DataFrame:
    """Give every piece a place in as few sequences of ``size`` tokens as the plan finds.

    Adds ``sequence_id`` and ``offset``; input columns of those names are replaced.  Sequences
    have no gaps.  Lengths must lie between 1 and ``size``; a row with another or no length
    gets no place (nulls).  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    fits = F.coalesce(F.col(length).between(1, size), F.lit(False))
    # Equal lengths may be very many: they are counted and ranked in parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.select(F.struct(*names).alias("row"), F.when(fits, F.col(length)).cast("int").alias("_length"),
                         F.pmod(F.xxhash64(*names), F.lit(parts))
                         .cast("int").alias("_part")).checkpoint()
    counted = rows.groupBy("_length", "_part").agg(F.count("*").alias("_n"))
    lengths = counted.where("_length is not null").groupBy("_length").agg(F.sum("_n")).collect()  # at most ``size`` rows
    places = _places(plan({r[0]: r[1] for r in lengths}, size))
    before = counted.select("_length", "_part", (F.sum("_n").over(
        Window.partitionBy("_length").orderBy("_part")) - F.col("_n")).alias("_before"))
    ranked = (rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_length", "_part").orderBy("row")) - 1)
                  .join(before, ["_length", "_part"], "left"))
    key = places[:, 0] << 48 | places[:, 1]

    def place(batches):
        for batch in batches:
            known = batch.column("_length").is_valid()
            size_of = batch.column("_length").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_at").fill_null(0).to_numpy(zero_copy_only=False)
            if len(places):
                at = np.maximum(np.searchsorted(key, size_of << 48 | rank, "right") - 1, 0)
                _, first, times, sequence, offset = places[at].T
                sequence, offset = sequence + (rank - first) % times, offset + (rank - first) // times * size_of
            else:
                sequence = offset = rank
            lost = ~np.asarray(known.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sequence, mask=lost), pa.array(offset, mask=lost)],
                ["row", "sequence_id", "offset"])

    schema = StructType([rows.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (ranked.select("row", "_length", (F.col("_before") + F.col("_rank")).cast("long").alias("_at"))
                  .mapInArrow(place, schema).select("row.*", "sequence_id", "offset"))


def packing_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece: its tokens' digest and its place in a sequence of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = cut_into_pieces(docs, tokenizer or default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                              F.crc32("ids").alias("ids_crc32")))
