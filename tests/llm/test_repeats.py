"""Removal of repeated bytes and words, compared with a search over all earlier documents."""

import hashlib
import random
import re

import numpy as np
import pytest

from aerolith.llm import substring_dedup, suffix_dedup
from aerolith.llm.suffix_dedup import remove_repeated_text, two_stage_order
from aerolith.llm.substring_dedup import remove_repeated_passages
from tests.helpers import data_dir


def made_up_documents(seed: int) -> list[tuple]:
    """Random texts made for the test: shared passages, runs of one byte, copies, odd rows."""
    rng = random.Random(seed)
    syllables = ["ab", "ba", "é", "c", "日", "xy", "a"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 90))) for _ in range(6)] + ["=" * 90, "a\0b" * 30]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(0, 3))]
        parts += rng.sample(passages, rng.randint(0, 2))
        rng.shuffle(parts)
        rows.append((i, rng.choice([" ", "\n", "", "\t "]).join(parts), "made up"))
    rows += [(100, rows[3][1], None), (101, rows[3][1], None), (102, None, "x"), (103, "", "x"), (None, rows[5][1], "x")]
    rows += [rows[7], rows[7]]
    rng.shuffle(rows)
    return rows


def earlier_windows(rows, items, size):
    """First owner of every window: the smallest document id."""
    owner = {}
    for doc, text, *_ in rows:
        doc = 1 << 62 if doc is None else doc
        seq = items(text)
        for i in range(len(seq) - size + 1):
            owner[seq[i:i + size]] = min(doc, owner.get(seq[i:i + size], doc))
    return owner


def covered_items(doc, seq, owner, size):
    doc = 1 << 62 if doc is None else doc
    marks = [False] * len(seq)
    for i in range(len(seq) - size + 1):
        if owner[seq[i:i + size]] < doc:
            marks[i:i + size] = [True] * size
    return marks


def runs(marks):
    return sum(m and not (i and marks[i - 1]) for i, m in enumerate(marks))


as_bytes = lambda text: (text or "").encode()
as_words = lambda text: tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_equal_brute_force(spark, seed):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    owner = earlier_windows(rows, as_bytes, 50)
    expected = []
    for doc, text, _ in rows:
        body = as_bytes(text)
        marks = covered_items(doc, body, owner, 50)
        expected.append((doc, bytes(b for b, m in zip(body, marks) if not m), runs(marks)))
    got = [(r.doc_id, bytes(r.kept), len(r.removed)) for r in remove_repeated_text(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    for r in remove_repeated_text(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


@pytest.mark.parametrize("seed", [3, 4])
def test_words_equal_brute_force(spark, seed):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    owner = earlier_windows(rows, as_words, 20)
    expected = []
    for doc, text, _ in rows:
        seq = as_words(text)
        marks = covered_items(doc, seq, owner, 20)
        expected.append((doc, " ".join(w for w, m in zip(seq, marks) if not m), len(seq), runs(marks)))
    got = [(r.doc_id, r.kept, r.n_words, len(r.removed)) for r in remove_repeated_passages(docs, window=20).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_two_stage_order_is_lexicographic():
    rng = np.random.default_rng(5)
    strings = [rng.integers(0, 4, n).astype(np.uint8) for n in (12, 12, 20, 9, 30)] + [np.full(25, 3, np.uint8)]
    size = np.array([len(s) for s in strings])
    begin = np.cumsum(size + 60) - size - 60
    text = np.zeros(int((size + 60).sum()) + 8, np.uint8)
    for b, s in zip(begin, strings):
        text[b:b + len(s)] = s
    order = two_stage_order(text, begin, size, size - 5, 50)
    suffixes = [text[p:p + 50].tobytes() for p in order]
    assert suffixes == sorted(suffixes)
    assert set(order) >= {b + i for b, n in zip(begin, size) for i in range(n - 5)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_text(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_on_tables(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()][:]
    for job, items, size, glue in ((suffix_dedup.suffix_dedup_job, as_bytes, 50, b""),
                                   (substring_dedup.substring_dedup_job, as_words, 50, " ")):
        owner = earlier_windows(rows, items, size)
        expected = []
        for doc, text in rows:
            seq = items(text)
            marks = covered_items(doc, seq, owner, size)
            kept = [x for x, m in zip(seq, marks) if not m]
            body = bytes(kept) if glue == b"" else glue.join(kept).encode()
            expected.append((doc, len(seq), sum(marks), hashlib.sha256(body).hexdigest()))
        got = [(r.doc_id, r[1], r.n_removed, r.kept_sha256) for r in job(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
