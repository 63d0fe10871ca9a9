"""Automaton scores against a plain bigram model, and against the word-count baseline on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolith.llm.language_model import DISCOUNT, PRIOR, language_model_job, score_texts
from tests.helpers import data_dir


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def plain_scores(texts, train):
    count, pairs = Counter(), Counter()
    for text, used in zip(texts, train):
        if used:
            seq = tokens(text)
            count.update(seq)
            pairs.update(zip(seq, seq[1:]))
    total, types = sum(count.values()), len(count)
    root = lambda w: (count[w] - DISCOUNT) / total if count[w] else DISCOUNT / total
    result = []
    for text in texts:
        seq, score = tokens(text), 0.0
        for before, word in zip([None, *seq], seq):
            after = count[before] if before is not None else 0  # nothing comes before the first word
            pair = pairs[before, word] if before is not None else 0
            score += math.log10((pair + PRIOR * root(word)) / (after + PRIOR))
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (types + 1))) for w in seq)
        result.append((len(seq), sum(count[w] > 0 for w in seq), total, base, score))
    return result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_plain_model(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in docs}
    expected = dict(zip(held, plain_scores([r.text for r in docs], [not x for x in held.values()])))
    rows = language_model_job(spark, data_dir(scale)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.held_out == held[r.doc_id]
        assert tuple(r)[2:] == pytest.approx(expected[r.doc_id], rel=1e-9)
    apart = [r for r in rows if r.held_out]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)


def test_odd_rows(spark):
    rows = [(1, None, 5.0), (2, "", 5.0), (None, "a b a b", None), (3, "a b " * 30000, 1.0), (3, "A b c", 1.0), (3, "A b c", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = score_texts(docs, F.col("doc_id") == 3).collect()
    expected = plain_scores([r[1] for r in rows], [r[0] == 3 for r in rows])
    key = lambda x: [round(v, 6) for v in x]
    assert sorted(key(tuple(r)[2:]) for r in got) == sorted(key(x) for x in expected)
    assert {r.score for r in score_texts(docs, F.lit(False)).collect()} == {0.0}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_gibberish_scores_below_every_text(spark):
    dice = random.Random(8)
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    letters = " ".join("".join(dice.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(200))  # made up
    scored = score_texts(docs.unionByName(spark.createDataFrame([(-1, letters)], docs.schema)), (F.col("doc_id") % 5 != 1) & (F.col("doc_id") >= 0))
    rows = scored.where("(doc_id % 5 = 1 or doc_id < 0) and n_tokens > 20").selectExpr("doc_id", "score / n_tokens AS mean").orderBy("mean").collect()
    assert rows[0].doc_id == -1 and rows[0].mean < rows[len(rows) // 2].mean - 1.5
