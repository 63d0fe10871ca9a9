"""Remove text that an earlier document already holds, found with sorted suffixes.

Every string of 50 bytes that also starts in a document with a smaller id is
removed, so copied passages keep one home wherever they occur.  The corpus is
searched in buckets (see ``repeats``).  Within a bucket the suffixes that begin
a window are put in order by two-stage sorting: only suffixes smaller than
their successor are sorted directly; the others follow by scanning the buckets
of first bytes from small to large, each suffix placing its predecessor.
Neighbours in that order with a common prefix of a whole window are one group
of equal passages, owned by the smallest document id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import BYTE_CODES, Spans, binary_column, list_column, ragged
from .repeats import RANGES, repeated_passages, with_results

RESULT = StructType().add("kept", "binary").add("removed", RANGES)
_PAD = 8


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, counted up to ``most``."""
    length = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    for step in range(most):
        same = text[a[open_] + step] == text[b[open_] + step]
        open_ = open_[same]
        length[open_] += 1
        if not len(open_):
            break
    return length


def _ordered_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the ``depth`` bytes that follow each."""
    eights = np.ndarray((len(text) - 7,), ">u8", text.tobytes(), strides=(1,))
    keys = [eights[at + step].astype(np.uint64) for step in range(0, depth, 8)]
    return at[np.lexsort(keys[::-1])]


def two_stage_order(text: np.ndarray, begin: np.ndarray, size: np.ndarray, wanted: np.ndarray,
                    depth: int) -> np.ndarray:
    """Suffixes of several strings in order, for the first ``wanted`` positions of each string.

    The strings lie in ``text`` at ``begin`` with ``size`` bytes each, followed by at least
    ``depth`` + 8 zero bytes that count as part of them.  Suffixes with the same first
    ``depth`` bytes are neighbours in the result, in no fixed order.  Some positions beyond
    the wanted ones may appear: those that the order of the last wanted one depends on.
    """
    at = ragged(begin, size + 1)
    here, after = text[at], text[at + 1]
    # A suffix is smaller than its successor if the next different byte is larger; the end counts as smaller.
    change = np.where(here != after, np.arange(len(at)), len(at))
    string_end = np.cumsum(size + 1) - 1
    change[string_end] = string_end
    turn = np.minimum.accumulate(change[::-1])[::-1]
    smaller = here[turn] < after[turn]
    smaller[string_end] = True
    smaller |= np.isin(turn, string_end) & (here == 0)
    # Needed: the wanted positions and those behind them up to the first that is sorted directly.
    first = string_end - size
    direct = np.flatnonzero(smaller)
    stop = direct[np.searchsorted(direct, first + wanted - 1)]
    place = np.full(len(at), -1)
    chosen = ragged(first, stop - first + 1)
    place[chosen] = np.arange(len(chosen))
    at, byte, smaller = at[chosen], here[chosen], smaller[chosen]
    heads = np.zeros(len(at), bool)
    heads[place[first]] = True

    number = np.full(len(text), -1, np.int64)
    number[at] = np.arange(len(at))
    sorted_directly = number[_ordered_directly(text, at[smaller], depth)]
    edges = np.searchsorted(byte[sorted_directly], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for value in range(256):
        bucket = []
        found = np.concatenate(waiting[value]) if waiting[value] else np.zeros(0, np.int64)
        while len(found):  # a run of one byte places its predecessors in its own bucket
            bucket.append(found)
            before = found[~heads[found]] - 1
            found = before[byte[before] == value]
        bucket.append(sorted_directly[edges[value]:edges[value + 1]])
        done = np.concatenate(bucket)
        if not len(done):
            continue
        order.append(done)
        before = done[~heads[done]] - 1
        before = before[(byte[before] > value) & ~smaller[before]]
        before = before[np.argsort(byte[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(byte[before])) + 1
        for part in np.split(before, cuts):
            if len(part):
                waiting[byte[part[0]]].append(part)
    return at[np.concatenate(order)] if order else at


class SortedSuffixes:
    """Windows of bytes, compared through the order of their suffixes."""

    body_type = np.uint8

    def __init__(self, window: int, whole_characters: bool):
        self.window, self.seed, self.whole_characters = window, window * 2 // 5, whole_characters

    def items(self, text, offsets):
        return BYTE_CODES[text], offsets

    def body_items(self, run):
        return run.astype(np.int64) + self.window - 1

    def bodies(self, text, spans: Spans, start, run):
        return text[ragged(start, self.body_items(run))]

    def owners(self, run, bodies, doc):
        size = self.body_items(run)
        begin = np.cumsum(size + self.window + _PAD) - size - self.window - _PAD
        text = np.zeros(int((size + self.window + _PAD).sum()) + _PAD, np.uint8)
        text[ragged(begin, size)] = bodies
        order = two_stage_order(text, begin, size, run, self.window)
        unit = np.searchsorted(begin, order, "right") - 1
        inside = order - begin[unit] < run[unit]
        order, unit = order[inside], unit[inside]
        new = np.ones(len(order), bool)
        new[1:] = common_prefix(text, order[:-1], order[1:], self.window) < self.window
        first = np.flatnonzero(new)
        smallest = np.minimum.reduceat(doc[unit], first)
        owner = np.empty(len(order), np.int64)
        owner[(np.cumsum(run) - run)[unit] + order - begin[unit]] = np.repeat(
            smallest, np.diff(np.append(first, len(order))))
        return owner

    def cut(self, text, offsets, covered):
        if self.whole_characters and len(text):
            begins = (text & 0xC0) != 0x80
            begins[offsets[:-1][offsets[:-1] < len(text)]] = True
            first = np.flatnonzero(begins)
            whole = np.logical_and.reduceat(covered, first)
            covered = np.repeat(whole, np.diff(np.append(first, len(text))))
        kept_until = np.append(0, np.cumsum(~covered))[offsets]
        edge = np.zeros(len(text) + 1, bool)
        edge[offsets] = True
        begins, ends = covered.copy(), covered.copy()
        begins[1:] &= ~covered[:-1] | edge[1:-1]
        ends[:-1] &= ~covered[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        owner = np.searchsorted(offsets, start, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array((start - offsets[owner]).astype(np.int32)), pa.array((end - offsets[owner]).astype(np.int32))],
            ["start", "end"])
        return pa.StructArray.from_arrays(
            [binary_column(text[~covered], kept_until), list_column(spans, np.searchsorted(start, offsets))],
            ["kept", "removed"])


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50,
                         whole_characters: bool = False) -> DataFrame:
    """Cut from each text every byte covered by ``window`` bytes that also start in an earlier document.

    Adds ``kept`` (the remaining bytes) and ``removed`` (the maximal cut byte ranges, ``end``
    exclusive); input columns of those names are replaced.  Passages are judged on the input
    texts and never cross documents.  A null text counts as empty.  "Earlier" means a smaller
    ``doc_id``; rows with equal ids do not repeat each other, and a null id comes last.  With
    ``whole_characters`` a character is only cut if all its bytes are, so ``kept`` stays valid
    UTF-8.  An empty table gives an empty result.
    """
    found = repeated_passages(docs, doc_id, text, SortedSuffixes(window, whole_characters), RESULT)
    return with_results(found, ["kept", "removed"])


def suffix_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, the bytes removed as repeats, the removed runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_text(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
