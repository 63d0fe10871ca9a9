"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

Rolling fingerprints of runs of words and of whole lines show which of them occur
again within the same text, for all texts of a slice at once.  What counts is the
share of characters that repeats cover, at several phrase lengths: a text may repeat
short phrases, but long ones should hardly ever come back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import BYTE_CODES, Spans, scrambled, text_slices, words

PHRASE = 5
# Largest accepted share of a text's characters inside phrases of so many words that have come
# before, as in published rules for web text; the last is for characters in repeated lines.  A
# phrase's first occurrence does not count, so that one quoted line does not condemn a short text.
PHRASE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = [f"repeated_{n}_words" for n in PHRASE_LIMITS] + ["repeated_lines"]


def _recurring(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each two offsets."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def _covered(at: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in the phrases of ``size`` words that start at ``at``."""
    change = np.zeros(count + size + 1, np.int64)
    change[at] += 1
    change[at + size] -= 1
    return np.cumsum(change)[:count] > 0


def measure(text: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and repeated shares of every text of a slice."""
    spans = Spans(BYTE_CODES[text])
    start, end, of_words = words(text, offsets)
    chars_until = np.append(0, np.cumsum((text & 0xC0) != 0x80, dtype=np.int64))
    chars = chars_until[end] - chars_until[start]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(of_words))
    result = {"n_words": np.diff(of_words), "word_chars": _per_text(chars, of_words),
              "n_symbols": _per_text(_SYMBOLS[text], offsets)}

    every = np.maximum(result["word_chars"], 1)
    phrases = Spans(spans.of(start, end))
    at = np.arange(len(start))
    for size in PHRASE_LIMITS:
        # A longer phrase can only recur where the shorter one at its start does.
        at = at[at + size <= of_words[1:][owner[at]]]
        again, before = _recurring(phrases.of(at, at + size) ^ scrambled(owner[at].astype(np.uint64)))
        if size == PHRASE:
            result["n_repeat_words"] = _per_text(_covered(at[again], size, len(start)), of_words)
        repeats = _covered(at[before], size, len(start))
        result[f"repeated_{size}_words"] = _per_text(np.where(repeats, chars, 0), of_words) / every
        at = at[again]

    breaks = np.flatnonzero(text == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(text)]
    line_owner = np.searchsorted(offsets, line_start, "right") - 1
    line_end = np.minimum(np.append(line_start[1:], len(text)), offsets[line_owner + 1])
    line_end = np.where((line_end > line_start) & (text[line_end - 1] == 10), line_end - 1, line_end)
    word_from, word_to = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    filled = word_to > word_from
    line_chars = np.append(0, np.cumsum(chars))
    line_chars = (line_chars[word_to] - line_chars[word_from])[filled]
    line_owner, keys = line_owner[filled], spans.of(line_start, line_end)[filled]
    _, before = _recurring(keys ^ scrambled(line_owner.astype(np.uint64)))
    edges = np.searchsorted(line_owner, np.arange(len(offsets)))
    result["n_dup_lines"] = _per_text(before, edges)
    result["repeated_lines"] = _per_text(np.where(before, line_chars, 0), edges) / every
    return result


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every text and decide whether it is kept.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words`` (words in phrases of five that occur
    again), the share of characters in phrases of 5 to 10 words and in lines that have come
    before, ``base_failed`` (too short, or over a fifth of the words repeat) and ``kept``
    (nothing fails).  Input columns of those names are replaced.  A null or empty text has no
    words and is not kept.  An empty table gives an empty result.
    """
    schema = StructType([docs.select(F.struct("*").alias("row")).schema["row"]])
    for name in _COUNTS + _SHARES:
        schema = schema.add(name, "long" if name in _COUNTS else "double")

    def look(batches):
        for batch in batches:
            row = batch.column("row")
            for first, body, offsets in text_slices(row.field(text)):
                found = measure(body, offsets)
                yield pa.RecordBatch.from_arrays(
                    [row.slice(first, len(offsets) - 1), *[pa.array(found[x]) for x in _COUNTS + _SHARES]],
                    ["row", *_COUNTS, *_SHARES])

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    accepted = F.col("repeated_lines") <= LINE_LIMIT
    for size, limit in PHRASE_LIMITS.items():
        accepted &= F.col(f"repeated_{size}_words") <= limit
    added = [*_COUNTS, *_SHARES, "base_failed", "kept"]
    return (docs.select(F.struct("*").alias("row")).mapInArrow(look, schema)
                .withColumn("base_failed", failed).withColumn("kept", ~failed & accepted)
                .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in added], *added))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, its repeated shares and the verdict."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", *_COUNTS, "base_failed", "kept", *_SHARES)
