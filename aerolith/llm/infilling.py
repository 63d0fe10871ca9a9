"""Rearrange texts so that a model learns to fill in a missing middle.

Most texts are cut at two random characters into prefix, middle and suffix, and the middle
moves to the end behind markers.  Cuts are drawn over characters, while tasks see UTF-8
bytes: the bytes of many texts are read as 64-bit words, the last byte of every character
is marked in all eight bytes of a word at once, and the marks are counted by word.  A search
over the running counts then finds the word of a cut, and arithmetic within that word its byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_ONES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_ADDED = ["n_chars", "form", "prefix_chars", "middle_chars", "output"]


class Characters:
    """Where characters end in UTF-8 bytes, by 64-bit words."""

    def __init__(self, text: np.ndarray):
        padded = np.zeros((len(text) // 8 + 1) * 8, np.uint8)
        padded[:len(text)] = text
        words = padded.view("<u8")
        # A byte begins a character unless its two highest bits are 10; the byte before it ends one.
        begins = (~(words >> np.uint64(7)) | words >> np.uint64(6)) & _ONES
        after = np.append(begins[1:], _ONES)
        self.ends = begins >> np.uint64(8) | after << np.uint64(56)
        self.until = np.append(0, np.cumsum(np.bitwise_count(self.ends), dtype=np.int64))

    def before(self, offset: np.ndarray) -> np.ndarray:
        """Number of characters that end before each byte offset."""
        word, rest = offset >> 3, (offset & 7).astype(np.uint64)
        below = (np.uint64(1) << np.uint64(8) * rest) - np.uint64(1)
        return self.until[word] + np.bitwise_count(self.ends[word] & below)

    def after(self, count: np.ndarray) -> np.ndarray:
        """Byte offset behind the first ``count`` characters."""
        word = np.maximum(np.searchsorted(self.until, count, "left") - 1, 0)
        rank = (count - self.until[word]).astype(np.uint64)
        # Every byte of the product counts the marks up to it; those with the rank or more keep their top bit.
        reached = (self.ends[word] * _ONES | _TOPS) - rank * _ONES & _TOPS
        return np.where(count > 0, word * 8 + 9 - np.bitwise_count(reached).astype(np.int64), 0)


def _rearranged(body: bytes, form: str, start: int, low: int, high: int, end: int) -> bytes:
    prefix, middle, suffix = body[start:low], body[low:high], body[high:end]
    if form == PREFIX_FIRST:
        return b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])
    if form == SUFFIX_FIRST:
        return b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])
    return body[start:end]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearrange every text; ``restored`` undoes it.

    Adds ``n_chars`` (characters of the text), ``form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix first; ``plain``: as it was), ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``; input columns of those names are replaced.  All draws follow from ``seed`` and
    ``doc_id``, so rows with equal ids are cut alike, given equal texts, and a null id counts as an
    empty one.  A null text counts as empty.  Empty texts and those that already hold a marker stay
    plain.  An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c not in _ADDED]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    content = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(content, F.lit(PREFIX)) | F.contains(content, F.lit(SUFFIX)) | F.contains(content, F.lit(MIDDLE))
    form = (F.when((content == "") | marked | (draw[2] % 100 >= 100 - plain_percent), PLAIN)
            .when(draw[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    rows = docs.select(F.struct(*dict.fromkeys([*names, text])).alias("row"), form.alias("form"),
                       draw[0].alias("first"), draw[1].alias("second"))

    def arrange(batches):
        for batch in batches:
            row, forms = batch.column("row"), batch.column("form")
            draws = np.stack([batch.column(c).to_numpy() for c in ("first", "second")])
            for first, body, offsets in text_slices(row.field(text)):
                here = slice(first, first + len(offsets) - 1)
                characters = Characters(body)
                before = characters.before(offsets)
                count = np.diff(before)
                cuts = np.sort(draws[:, here] % (count + 1), axis=0)
                low, high = characters.after(before[:-1] + cuts)
                form, content = forms.slice(first, len(count)), body.tobytes()
                output = [_rearranged(content, *place) for place in zip(
                    form.to_pylist(), offsets[:-1].tolist(), low.tolist(), high.tolist(), offsets[1:].tolist())]
                plain = np.asarray(form) == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [row.slice(first, len(count)), pa.array(count), form, pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(output, pa.binary()).view(pa.string())],
                    ["row", *_ADDED])

    schema = StructType([rows.schema["row"]])
    for name in _ADDED:
        schema = schema.add(name, "string" if name in ("form", "output") else "long")
    return rows.mapInArrow(arrange, schema).select(*[F.col("row").getField(c).alias(c) for c in names], *_ADDED)


def restored(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def pieces(first: str, second: str) -> tuple[Column, Column]:
        opened = F.substring_index(head, second, 1)
        return F.substring(opened, len(first) + 1, 2 ** 31 - 1), F.substring_index(head, second, -1)

    prefix, suffix = pieces(PREFIX, SUFFIX)
    suffix_, prefix_ = pieces(SUFFIX, PREFIX)
    return (F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
            .when(form == SUFFIX_FIRST, F.concat(prefix_, middle, suffix_)).otherwise(output))


def infilling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its form, where it was cut, and digests of the rearranged and the restored text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
