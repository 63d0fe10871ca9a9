"""Documents dealt into blocks, and blocks that put questions to buckets.

Corpus-wide questions ("does this passage occur elsewhere?", "how often does
this word occur?") would need one shuffled row per passage or word.  Here the
documents are dealt into blocks of some megabytes.  Each block reduces its
passages to distinct 64-bit keys, cuts the sorted keys into ranges, and sends
one binary value per range; the bucket that holds a range answers every block
that asked.  A passage that a third of all documents share reaches its bucket
once per block, not once per document.

Blocks are computed again for each step from the same shuffled documents; Spark
reuses that exchange within a job, and a lost executor only costs the
recomputation of its blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
BLOCKS_PER_PARTITION = 1


def in_blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Rows ``(block, row)`` with each input row as a struct, and the number of blocks.

    Blocks hold about ``BLOCK_BYTES`` of text; small inputs still get some for every
    shuffle partition, so that all cores have work.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(BLOCKS_PER_PARTITION * partitions, -(-size // BLOCK_BYTES))
    dealt = F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).cast("int")
    return docs.select(dealt.alias("block"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), blocks


def bucket_edges(sorted_keys: np.ndarray, buckets: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted keys of so many bits fall into; where each one's range begins, and the last ends."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    owner = (((sorted_keys >> np.uint64(bits - 32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return owner[first], np.append(first, len(owner))


def doc_numbers(column) -> np.ndarray:
    """Document ids as 64-bit integers; a missing id comes after all others."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
