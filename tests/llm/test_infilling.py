"""Cuts, rearranged texts and their way back, against plain Python over characters."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.llm.infilling import Characters, fill_in_middle, infilling_job, restored
from tests.helpers import data_dir


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_character_ends_in_words():
    text = "aé€😀" * 40 + "xyz" + "é" * 9
    data = np.frombuffer(text.encode(), np.uint8)
    characters = Characters(data)
    offsets = np.cumsum([0] + [len(c.encode()) for c in text])
    assert (characters.after(np.arange(len(text) + 1)) == offsets).all()
    assert (characters.before(offsets) == np.arange(len(text) + 1)).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_plain_python(spark, scale):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()]
    wanted = [(i, *expected(i, t)[:4], digest(expected(i, t)[4]), digest(t or "")) for i, t in texts]
    assert sorted(map(repr, wanted)) == sorted(repr(tuple(r)) for r in infilling_job(spark, data_dir(scale)).collect())


def test_odd_rows_come_back(spark):
    # Made-up texts: markers inside, only wide characters, texts that end like a marker, and one above a slice.
    texts = [None, "", "a", "😀", "é" * 50, "x<P", "<", "<<S", "has <M> inside", "\x00b\n", "long é " * 300_000] * 3
    rows = [(None if i == 4 else i % 20, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    assert sorted(repr(expected(r[0], r[1])) for r in rows) == sorted(
        repr((r.n_chars, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in found)
    assert all(r.back == (r.text or "") for r in found)
    assert fill_in_middle(docs.limit(0)).count() == 0
