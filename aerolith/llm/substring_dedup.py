"""Remove passages of words that an earlier document already holds, found by shared seeds.

Documents are joined on winnowed seeds: the smallest fingerprint of 25 words in
every window of 50 (see ``repeats``).  Where a seed is shared, the windows of 50
words around it are compared by one fingerprint each, for all documents of the
seed at once, so no pair of documents is ever formed.  Equal windows are
repeats, and overlapping ones grow together into maximal repeats, which are
removed from every document but the one with the smallest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import BYTE_CODES, Spans, binary_column, list_column, ragged, scrambled, words
from .repeats import RANGES, repeated_passages, with_results

RESULT = StructType().add("kept", "string").add("n_words", "integer").add("removed", RANGES)


class ExtendedSeeds:
    """Windows of words around a shared seed, compared by their fingerprints."""

    body_type = np.uint64

    def __init__(self, window: int):
        self.window, self.seed = window, (window + 1) // 2

    def items(self, text, offsets):
        start, end, word_offsets = words(text, offsets)
        return Spans(BYTE_CODES[text]).of(start, end), word_offsets

    def body_items(self, run):
        return run.astype(np.int64)

    def bodies(self, text, spans: Spans, start, run):
        """One fingerprint for every full window around the seed; equal windows have equal ones."""
        first = ragged(start, self.body_items(run))
        return scrambled(spans.of(first, first + self.window) ^ np.uint64(self.window))

    def owners(self, run, bodies, doc):
        docs = np.repeat(doc, run)
        order = np.argsort(bodies)
        ordered = bodies[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        owner = np.empty(len(bodies), np.int64)
        owner[order] = np.repeat(np.minimum.reduceat(docs[order], first),
                                 np.diff(np.append(first, len(bodies))))
        return owner

    def cut(self, text, offsets, covered):
        start, end, word_offsets = words(text, offsets)
        kept = np.flatnonzero(~covered)
        kept_until = np.searchsorted(kept, word_offsets)
        space = np.ones(len(kept), np.int64)
        space[kept_until[1:][np.diff(kept_until) > 0] - 1] = 0  # none behind a text's last word
        length = end[kept] - start[kept] + space
        data = np.append(text, np.uint8(32))[ragged(start[kept], length)]
        until = np.append(0, np.cumsum(length))
        data[until[1:][space > 0] - 1] = 32
        edge = np.zeros(len(start) + 1, bool)
        edge[word_offsets] = True
        begins, ends = covered.copy(), covered.copy()
        begins[1:] &= ~covered[:-1] | edge[1:-1]
        ends[:-1] &= ~covered[1:] | edge[1:-1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        owner = np.searchsorted(word_offsets, first, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array((first - word_offsets[owner]).astype(np.int32)),
             pa.array((last - word_offsets[owner]).astype(np.int32))], ["start", "end"])
        return pa.StructArray.from_arrays(
            [binary_column(data, until[kept_until]).cast(pa.string()),
             pa.array(np.diff(word_offsets).astype(np.int32)),
             list_column(spans, np.searchsorted(first, word_offsets))], ["kept", "n_words", "removed"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = 50) -> DataFrame:
    """Cut from each text every word covered by ``window`` words that also start in an earlier document.

    Words are runs of characters other than ASCII white space, compared unchanged.  Adds
    ``kept`` (the remaining words, joined by one space), ``n_words`` (words before) and
    ``removed`` (the maximal repeats as word ranges, ``end`` exclusive); input columns of those
    names are replaced.  A null text has no words.  "Earlier" means a smaller ``doc_id``; rows
    with equal ids do not repeat each other, and a null id comes last.  An empty table gives an
    empty result.
    """
    found = repeated_passages(docs, doc_id, text, ExtendedSeeds(window), RESULT)
    return with_results(found, ["kept", "n_words", "removed"])


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them were removed as repeats, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + (r["end"] - r["start"]))
    return remove_repeated_passages(docs).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), removed.alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
