"""Repetition measures against a plain count for each text."""

import re
from collections import Counter

import pytest

from aerolith.llm.quality import PHRASE_LIMITS, judge, quality_job
from tests.helpers import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    chars = sum(map(len, words))
    seen, lines, line_chars = set(), 0, 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            line_chars += sum(map(len, WORD.findall(line))) * (line in seen)
            seen.add(line)
    covered, shares = {}, []
    for size in PHRASE_LIMITS:
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        count = Counter(windows)
        covered[size] = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(size)}
        later = {i + j for i, w in enumerate(windows) if w in windows[:i] for j in range(size)} if covered[size] else ()
        shares.append(sum(len(words[i]) for i in later) / max(chars, 1))
    repeat = len(covered[5])
    failed = len(words) < 10 or 100 * repeat > 20 * len(words)
    kept = not failed and line_chars / max(chars, 1) <= 0.2 and all(
        s <= limit for s, limit in zip(shares, PHRASE_LIMITS.values()))
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text or "")), lines, repeat, failed, kept)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_plain_counts(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    for r in quality_job(spark, data_dir(scale)).collect():
        assert tuple(r)[1:8] == expected(texts[r.doc_id]), r.doc_id


def test_odd_rows(spark):
    texts = [None, "", "\n", "\n\n a\n a\na\n", "x\r\nx\r\n", "a b c d e " * 9, "é\n" * 3, " ", "a\n\na", "one " * 40000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, kept int")
    got = judge(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             "base_failed", "kept").collect()
    assert [tuple(r)[1:] for r in got] == [expected(r.text) for r in got]
    assert judge(docs.limit(0)).count() == 0
