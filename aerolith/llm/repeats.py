"""Passages that already start in an earlier document, found across the whole corpus.

A passage is any ``window`` consecutive items (bytes or words) of one document.
The search is exact and never compares pairs of documents:

1. Every window names one *anchor*: the smallest fingerprint among its runs of
   ``seed`` items.  Equal windows have equal anchors.  Neighbouring windows
   mostly share theirs and form a *unit* of up to 32 windows.
2. Blocks send their distinct anchors to buckets, which answer with those that
   more than one document holds (see ``blocks``).
3. Blocks send the units of shared anchors, equal units once, with the smallest
   id of their documents.  The bucket settles for each window which document
   owns it: the one with the smallest id.  How it does that is the method of
   the caller (sorted suffixes, or matches extended from seeds).
4. Blocks mark the windows owned by a smaller id and cut the covered items.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from .arrays import Spans, joined, ragged, scrambled, sliding_min, text_slices
from .blocks import bucket_edges, doc_numbers, in_blocks

RANGES = ArrayType(StructType().add("start", "integer").add("end", "integer"))
UNIT_WINDOWS = 32  # one bit each in a 32-bit mask
PARTS = 8  # a bucket compares its windows in so many parts, one after the other, to need less memory
_ASK = "bucket int, block int, anchors binary"
_SHARED = "block int, bucket int, shared binary"
_UNITS = "bucket int, block int, part binary, key binary, doc binary, run binary, several binary, body binary"
_OWNED = "block int, key binary, mask binary"


@dataclass
class Units:
    """Runs of neighbouring windows with one anchor."""

    anchor: np.ndarray  # 48 bits
    key: np.ndarray    # fingerprint of all items that the windows cover
    doc: np.ndarray    # position of the document in its slice
    start: np.ndarray  # first item of the first window
    run: np.ndarray    # number of windows


class Method(Protocol):
    """What a caller of the search decides: the items, and how windows are compared."""

    window: int
    seed: int

    def items(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the items of a slice, and the offsets of each document's items."""

    def bodies(self, text: np.ndarray, spans: Spans, start: np.ndarray, run: np.ndarray) -> np.ndarray:
        """What the bucket needs of each unit to compare windows, one after the other."""

    def owners(self, run: np.ndarray, bodies: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Smallest document id that holds each window, for all windows of all units in turn."""

    def cut(self, text: np.ndarray, offsets: np.ndarray, covered: np.ndarray) -> pa.StructArray:
        """The result for each document of a slice, given which of its items are covered."""


def window_units(spans: Spans, offsets: np.ndarray, window: int, seed: int) -> Units:
    """All windows that lie within one document, as units."""
    none = np.zeros(0, np.int64)
    count = len(spans.sums) - window
    if count <= 0:
        return Units(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    least = sliding_min(spans.every(seed), window - seed + 1)
    last = np.repeat(offsets[1:] - window, np.diff(offsets))[:count]
    at = np.flatnonzero(np.arange(count) <= last)
    value = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    within = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(within % UNIT_WINDOWS == 0)
    start, run = at[first], np.diff(np.append(first, len(at)))
    return Units(scrambled(value[first]) >> np.uint64(16), spans.of(start, start + run + window - 1),
                 np.searchsorted(offsets, start, "right") - 1, start, run)


def _slices(table: pa.Table, doc_id: str, text: str, method: Method):
    """(documents' ids, text, offsets, item spans, item offsets, units) of each slice of a block."""
    row = table["row"].combine_chunks()
    row = row if isinstance(row, pa.StructArray) else pa.concat_arrays(row.chunks)
    ids = doc_numbers(row.field(doc_id))
    for first, body, offsets in text_slices(row.field(text)):
        codes, item_offsets = method.items(body, offsets)
        spans = Spans(codes)
        yield (ids[first:first + len(offsets) - 1], body, offsets, spans, item_offsets,
               window_units(spans, item_offsets, method.window, method.seed))


def _first_of_runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins in arrays sorted together."""
    new = np.ones(len(sorted_keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)


def _distinct_anchors(anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Sorted distinct anchors; the lowest bit tells whether several documents hold one."""
    anchors = anchors & ~np.uint64(1)
    order = np.argsort(anchors)
    anchors, docs = anchors[order], docs[order]
    first = _first_of_runs(anchors)
    if not len(first):
        return anchors
    several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    return anchors[first] | several.astype(np.uint64)


def _short(anchors: np.ndarray) -> bytes:
    """Anchors in six bytes each.  They only choose candidates, so a rare clash costs work, not results."""
    return np.ascontiguousarray(anchors.view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _anchors(column: pa.ChunkedArray) -> np.ndarray:
    """The anchors that ``_short`` has written."""
    data = joined(column, np.uint8).reshape(-1, 6)
    full = np.zeros((len(data), 8), np.uint8)
    full[:, :6] = data
    return full.view(np.uint64).ravel()


def _concatenated(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def repeated_passages(docs: DataFrame, doc_id: str, text: str, method: Method,
                      result: StructType) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with what ``method.cut`` returns as struct ``cut``.

    A window counts as repeated in a document if its items also start in a document with a
    smaller id.  Equal ids do not repeat each other; a missing id comes after all others.
    """
    blocked, blocks = in_blocks(docs, doc_id, text)

    def ask(table: pa.Table) -> pa.Table:
        anchors, ids = [], []
        for numbers, _, _, _, _, units in _slices(table, doc_id, text, method):
            anchors.append(units.anchor)
            ids.append(numbers[units.doc])
        distinct = _distinct_anchors(_concatenated(anchors, np.uint64), _concatenated(ids, np.int64))
        bucket, edge = bucket_edges(distinct, blocks, bits=48)
        return pa.table({
            "bucket": pa.array(bucket.astype(np.int32)),
            "block": pa.array(np.full(len(bucket), table["block"][0].as_py(), np.int32)),
            "anchors": pa.array([_short(distinct[a:b]) for a, b in zip(edge[:-1], edge[1:])], pa.binary())})

    def share(table: pa.Table) -> pa.Table:
        sizes = np.array([len(x) // 6 for x in table["anchors"].to_pylist()])
        anchors = _anchors(table["anchors"])
        plain = anchors & ~np.uint64(1)
        order = np.argsort(plain)
        sorted_plain = plain[order]
        first = _first_of_runs(sorted_plain)
        count = np.diff(np.append(first, len(anchors)))
        shared = np.zeros(len(anchors), bool)
        shared[order] = np.repeat(count > 1, count)
        shared |= (anchors & np.uint64(1)).astype(bool)
        edge = np.append(0, np.cumsum(sizes))
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "shared": pa.array([_short(anchors[a:b][shared[a:b]]) for a, b in zip(edge[:-1], edge[1:])],
                               pa.binary())})

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        known = np.sort(_anchors(right["shared"]) & ~np.uint64(1))
        found: dict[str, list] = {name: [] for name in ("anchor", "key", "doc", "run", "body", "size")}
        for numbers, body, _, spans, _, units in _slices(left, doc_id, text, method) if len(known) else ():
            plain = units.anchor & ~np.uint64(1)
            keep = known[np.minimum(np.searchsorted(known, plain), len(known) - 1)] == plain
            order = np.flatnonzero(keep)
            order = order[np.lexsort((numbers[units.doc[order]], units.key[order]))]
            key, doc = units.key[order], numbers[units.doc[order]]
            first = _first_of_runs(key)
            if not len(first):
                continue
            pick = order[first]
            several = np.maximum.reduceat(doc, first) != doc[first]
            found["anchor"].append(plain[pick])
            found["key"].append(key[first])
            found["doc"].append(np.stack([doc[first], several], 1))
            found["run"].append(units.run[pick].astype(np.uint8))
            content = method.bodies(body, spans, units.start[pick], units.run[pick])
            found["body"].append(content)
            found["size"].append(method.body_items(units.run[pick]))
        if not found["key"]:
            return pa.Table.from_pylist([], _arrow(_UNITS))
        parts = {k: np.concatenate(v) for k, v in found.items()}
        doc, several = parts["doc"][:, 0], parts["doc"][:, 1].astype(bool)
        order = np.lexsort((doc, parts["key"], parts["anchor"]))
        first = _first_of_runs(parts["anchor"][order], parts["key"][order])
        pick = order[first]
        several = (np.maximum.reduceat(several[order], first)
                   | (np.maximum.reduceat(doc[order], first) != doc[pick]))
        begin = np.cumsum(parts["size"]) - parts["size"]
        size = parts["size"][pick]
        content = parts["body"][ragged(begin[pick], size)]
        until = np.append(0, np.cumsum(size))
        bucket, edge = bucket_edges(parts["anchor"][pick], blocks, bits=48)
        cuts = list(zip(edge[:-1], edge[1:]))
        block = left["block"][0].as_py()
        fine = ((parts["anchor"][pick] >> np.uint64(16)) * np.uint64(blocks * PARTS)) >> np.uint64(32)

        def column(values: np.ndarray) -> pa.Array:
            return pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())

        return pa.table({
            "bucket": pa.array(bucket.astype(np.int32)), "block": pa.array([block] * len(bucket), pa.int32()),
            "part": column((fine % np.uint64(PARTS)).astype(np.uint8)), "key": column(parts["key"][pick]),
            "doc": column(doc[pick]), "run": column(parts["run"][pick]), "several": column(several),
            "body": pa.array([content[until[a]:until[b]].tobytes() for a, b in cuts], pa.binary())})

    def taken(key: np.ndarray, doc: np.ndarray, run: np.ndarray, content: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """For each unit, the windows that a smaller id holds, as bits; ``begin`` is where its body lies in ``content``."""
        order = np.lexsort((doc, key))
        first = _first_of_runs(key[order])
        pick = order[first]
        kind = np.empty(len(order), np.int64)
        kind[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        owner = method.owners(run[pick], content[ragged(begin[pick], method.body_items(run[pick]))], doc[pick])
        window = np.cumsum(run[pick]) - run[pick]
        windows = ragged(window[kind], run)
        bit = windows - np.repeat(window[kind], run)
        earlier = (owner[windows] < np.repeat(doc, run)).astype(np.uint64) << bit.astype(np.uint64)
        return np.add.reduceat(earlier, np.cumsum(run) - run).astype(np.uint32)

    def settle(table: pa.Table) -> pa.Table:
        units = {name: joined(table[name], dtype) for name, dtype in (
            ("part", np.uint8), ("key", np.uint64), ("doc", np.int64), ("run", np.uint8), ("several", bool))}
        sizes = np.array([len(x) for x in table["run"].to_pylist()])
        content = joined(table["body"], method.body_type)
        run = units["run"].astype(np.int64)
        size = method.body_items(run)
        begin = np.cumsum(size) - size
        mask = np.zeros(len(run), np.uint32)
        for part in range(PARTS):  # equal windows have equal anchors, and so are in one part
            at = np.flatnonzero(units["part"] == part)
            if len(at):
                mask[at] = taken(units["key"][at], units["doc"][at], run[at], content, begin[at])
        needed = (mask > 0) | units["several"]
        edge = np.append(0, np.cumsum(sizes))
        cuts = list(zip(edge[:-1], edge[1:]))
        return pa.table({
            "block": table["block"],
            "key": pa.array([units["key"][a:b][needed[a:b]].tobytes() for a, b in cuts], pa.binary()),
            "mask": pa.array([mask[a:b][needed[a:b]].tobytes() for a, b in cuts], pa.binary())})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        key, mask = joined(right["key"], np.uint64), joined(right["mask"], np.uint32)
        order = np.argsort(key)
        key, mask = key[order], mask[order]
        slices, kinds, docs_of = [], [], []
        for numbers, body, offsets, spans, item_offsets, units in _slices(left, doc_id, text, method):
            at = np.minimum(np.searchsorted(key, units.key), max(len(key) - 1, 0))
            found = np.flatnonzero(key[at] == units.key) if len(key) else np.zeros(0, np.int64)
            slices.append((body, offsets, item_offsets, units.start[found], units.run[found]))
            kinds.append(at[found])
            docs_of.append(numbers[units.doc[found]])
        smallest = np.full(len(key), np.iinfo(np.int64).max)
        np.minimum.at(smallest, _concatenated(kinds, np.int64), _concatenated(docs_of, np.int64))
        results = []
        for (body, offsets, item_offsets, start, run), kind, doc in zip(slices, kinds, docs_of):
            later = doc > smallest[kind]
            bits = np.where(later, np.uint32(0xFFFFFFFF), mask[kind])
            windows = ragged(start, run)
            bit = (windows - np.repeat(start, run)).astype(np.uint32)
            windows = windows[(np.repeat(bits, run) >> bit & np.uint32(1)).astype(bool)]
            change = np.zeros(item_offsets[-1] + method.window + 1, np.int64)
            np.add.at(change, windows, 1)
            np.subtract.at(change, windows + method.window, 1)
            results.append(method.cut(body, offsets, np.cumsum(change)[:item_offsets[-1]] > 0))
        return pa.table({"row": left["row"], "cut": pa.chunked_array(results)})

    by_block, by_bucket = blocked.groupBy("block"), "bucket"
    shared = by_block.applyInArrow(ask, _ASK).groupBy(by_bucket).applyInArrow(share, _SHARED)
    owned = (by_block.cogroup(shared.groupBy("block")).applyInArrow(send, _UNITS)
                     .groupBy(by_bucket).applyInArrow(settle, _OWNED))
    return by_block.cogroup(owned.groupBy("block")).applyInArrow(
        cut, StructType([blocked.schema["row"], StructField("cut", result)]))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])


def with_results(found: DataFrame, names: list[str]) -> DataFrame:
    """The input's columns followed by the results; a result replaces an input column of its name."""
    kept = [F.col("row").getField(c).alias(c) for c in found.schema["row"].dataType.names if c not in names]
    return found.select(*kept, *[F.col("cut").getField(c).alias(c) for c in names])
