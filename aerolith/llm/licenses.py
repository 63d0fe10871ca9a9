"""Find licence statements in texts with ordered signature rules.

Hundreds of regular expressions name licences, quote their notices or their tags (see
``license_rules``).  A rule only runs on texts that hold one of its gate words, which a table
lookup over the fingerprints of all words decides, so ordinary texts meet no expression at all.
Where detections overlap, one that lies within another gives way; of two that cross, or cover
the same words, the rule that comes first wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructType

from .arrays import BYTE_CODES, Spans, list_column, text_slices
from .license_rules import Rule, signatures

DETECTION = (StructType().add("label", StringType()).add("confidence", DoubleType()).add("first_word", LongType())
             .add("end_word", LongType()).add("always", BooleanType()))
_ADDED = ["n_words", "licenses"]

# Bytes of words, in lower case: 0-9, a-z and everything outside ASCII.  All others become blanks.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


class RuleBook:
    """Compiled rules and the fingerprints of their gate words."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.patterns = [re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])".encode()) for rule in rules]
        gates = sorted({gate for rule in rules for gate in rule.gates})
        text = np.frombuffer("".join(gates).encode(), np.uint8)
        end = np.cumsum([len(gate.encode()) for gate in gates])
        keys = Spans(BYTE_CODES[text]).of(np.append(0, end[:-1]), end)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.opened = [[i for i, rule in enumerate(rules) if gates[at] in rule.gates] for at in order]

    def candidates(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that are gates, and which gates they are."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[at] == keys)
        return found, at[found]

    def detections(self, text: bytes, gates) -> list[tuple[int, int, int]]:
        """(start, end, rule) of what stays of all matches of the opened rules, by start."""
        found = []
        for number in sorted({i for gate in gates for i in self.opened[gate]}):
            found += [(*match.span(), number) for match in self.patterns[number].finditer(text)]
        always = [x for x in found if self.rules[x[2]].always]
        return sorted(settled([x for x in found if not self.rules[x[2]].always]) + always)


@cache
def rule_book() -> RuleBook:
    """The worker's compiled rules."""
    return RuleBook(signatures())


def settled(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Detections (start, end, priority) that keep their ground; lower numbers go first."""
    outer, reach = [], -1
    for start, end, number in sorted(found, key=lambda x: (x[0], -x[1], x[2])):
        if end > reach:  # otherwise it lies within an earlier one
            outer.append((start, end, number))
            reach = end
    kept: list[tuple[int, int, int]] = []
    for start, end, number in sorted(outer, key=lambda x: (x[2], x[0])):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            insort(kept, (start, end, number))
    return kept


def _scan(body: np.ndarray, offsets: np.ndarray, book: RuleBook) -> tuple[np.ndarray, list[tuple]]:
    """Number of words of every text of a slice, and (text, rule, first word, end word) of all detections."""
    plain = _PLAIN[body]
    inside = plain != 32
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(body))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    of_words = np.searchsorted(start, offsets)
    word, gate = book.candidates(Spans(BYTE_CODES[plain]).of(start, end))
    owner = np.searchsorted(of_words, word, "right") - 1
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    found = []
    for text, gates in zip(owner[first].tolist(), np.split(gate, first[1:])):
        low, high = of_words[text], of_words[text + 1]
        size = end[low:high] - start[low:high] + 1
        # The words with one blank between them; a place there leads back to its word.
        here = plain[offsets[text]:offsets[text + 1]]
        keep = here != 32
        keep[1:] |= here[:-1] != 32
        place = np.cumsum(size) - size
        joined = here[keep].tobytes()
        if len(joined) >= size.sum():
            joined = joined[:int(size.sum()) - 1]
        for a, b, rule in book.detections(joined, np.unique(gates).tolist()):
            found.append((text, rule, int(np.searchsorted(place, a, "right")) - 1, int(np.searchsorted(place, b, "left"))))
    return np.diff(of_words), found


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses``: what each text says about its licence.

    Words are runs of letters and digits, where everything outside ASCII counts as letters.  Each
    detection has a ``label``, the ``confidence`` that it states the text's licence, its words
    (``first_word`` from 0, ``end_word`` exclusive) and ``always``, true for the phrases that are
    reported even within other detections.  They come by first word.  Input columns of the added
    names are replaced.  A null text counts as empty and has no detections; repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    names = [c for c in docs.columns if c not in _ADDED]
    rows = docs.select(F.struct(*dict.fromkeys([*names, text])).alias("row"))

    def scan(batches):
        book = rule_book()
        for batch in batches:
            row = batch.column("row")
            for first, body, offsets in text_slices(row.field(text)):
                count, found = _scan(body, offsets, book)
                rules = [book.rules[x[1]] for x in found]
                fields = pa.StructArray.from_arrays(
                    [pa.array([r.label for r in rules], pa.string()), pa.array([r.confidence for r in rules], pa.float64()),
                     pa.array([x[2] for x in found], pa.int64()), pa.array([x[3] for x in found], pa.int64()),
                     pa.array([r.always for r in rules], pa.bool_())], DETECTION.names)
                until = np.searchsorted([x[0] for x in found], np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays([row.slice(first, len(count)), pa.array(count), list_column(fields, until)],
                                                 ["row", *_ADDED])

    schema = StructType([rows.schema["row"]]).add("n_words", LongType()).add("licenses", ArrayType(DETECTION))
    return rows.mapInArrow(scan, schema).select(*[F.col("row").getField(c).alias(c) for c in names], *_ADDED)


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places and labels of the fixed phrases, all labels, and the highest confidence (0 without any)."""
    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    phrases = F.filter("licenses", lambda x: x["always"])
    starts = F.transform("phrases", lambda x: x["first_word"])
    return find_licenses(docs).withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("phrases")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["confidence"])), F.lit(0.0)).alias("score"))
