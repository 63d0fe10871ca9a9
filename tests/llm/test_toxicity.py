"""The term automaton against edit distances, and scores on held-out documents."""

import random

import numpy as np

from aerolith.llm.toxicity import SLIP, TERM, TermAutomaton, context_weight, learn_terms, score, toxicity_job
from tests.helpers import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def matches(automaton, found):
    text = np.frombuffer("".join(found).encode(), np.uint8)
    end = np.cumsum([len(x.encode()) for x in found])
    return automaton.match(text, end - [len(x.encode()) for x in found], end)


def test_automaton_equals_edit_distance():
    terms = ["abcab", "abccba", "bbac", "cabba"]
    stem = "bcabc"
    automaton = TermAutomaton([*terms, "cca*", stem + "*"], exceptions=["abcaba"])
    rng = random.Random(1)
    words = ["".join(rng.choice("abcx") for _ in range(rng.randint(1, 8))) for _ in range(20000)] + terms + ["abcaba"]
    words += [stem[:2] + "x" + stem[2:] + "ing", stem[:2] + stem[3:] + "ed", stem[:-1] + "x"]
    for word, got in zip(words, matches(automaton, words)):
        # A slip never changes the first letter.
        near = any(len(t) > 4 and word[1:] and t[0] == word[0] and distance(t[1:], word[1:]) == 1 for t in terms)
        # Nor the last letter of a beginning.
        near |= any(word[0] == stem[0] and word[n - 1] == stem[-1] and distance(stem[1:-1], word[1:n - 1]) == 1
                    for n in range(2, len(word) + 1))
        expected = TERM if word in terms or word.startswith(("cca", stem)) else SLIP if near and word != "abcaba" else 0
        assert got == expected, word


def test_quotation_counts_less():
    plain = context_weight([b"what", b"a", b"fool"], [b"fool", b"here"], 0)
    assert context_weight([b"he", b"said", b'"fool"'], [b'"fool"', b"once"], 0) < 0.3 * plain
    assert context_weight([b"you", b"fool"], [b"fool"], 1) > plain


def test_scores_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    rows = (toxicity_job(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas())
    bad, good = rows[rows.toxic == 1].score.to_numpy(), rows[rows.toxic == 0].score.to_numpy()
    # Some documents kept their label although their text was replaced by noise: no text can tell.
    assert (bad[:, None] > good).mean() + 0.5 * (bad[:, None] == good).mean() > 0.95
    assert (good < 0.5).mean() > 0.99
    assert (rows.predicted == rows.toxic).mean() > 0.97
    recall = rows[rows.toxic == 1].groupby("lang").predicted.mean()
    assert len(recall) == 4 and (recall > 0.6).all(), recall


def test_terms_of_a_small_language_count_and_those_of_copies_do_not(spark):
    # Made-up texts: "zwolp" marks 6 of 406 toxic texts, "kwimt" stands in 30 near-copies of one.
    rng = random.Random(3)
    text = lambda *more: " ".join([*("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(40)), *more])
    copied = text("kwimt")
    toxic = [text("grunk") for _ in range(400)] + [text("zwolp") for _ in range(6)] + [f"{copied} {i}" for i in range(30)]
    rows = [(t, 1) for t in toxic] + [(text(), 0) for _ in range(2000)]
    terms, _ = learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"grunk", "zwolp"} <= set(terms) and not any("kwimt".startswith(t.rstrip("*")) for t in terms)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (None, "x " * 50000, None), (3, "...", 1.0), (3, "...", 1.0)],
                                 "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(1, None), (9, 1), (None, 0)], "doc_id long, toxic int")
    got = score(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r.toxicity < 0.5 for r in got)
    assert score(docs.limit(0), labels.limit(0)).count() == 0
    assert toxicity_job(spark, data_dir("odd")).count() == spark.read.parquet(f"{data_dir('odd')}/documents.parquet").count()
