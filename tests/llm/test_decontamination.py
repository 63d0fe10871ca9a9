"""Leaked questions, copied and with other values, against clean texts; all texts made up for the test."""

import re

from aerolith.llm.decontamination import decontamination_job, find_leaks, remove_leaks
from tests.helpers import data_dir

QUESTION = "Yesterday morning Maria bought 12 apples and then 12 pears for 5 dollars each, how much did Maria pay in total?"
COPIES = {
    1: "intro words here. " + QUESTION + " and more",
    2: "x " * 3000 + "Yesterday morning Peter bought 7 apples and then 7 pears for 9 euros each, how much did Peter pay in total?",
}
CLEAN = {
    3: "Yesterday morning Peter bought 7 apples and then 8 pears for nobody",  # the question has one number twice
    4: "Yesterday morning somebody bought apples", 5: None, 6: "", 7: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15",
    8: "completely different words that were never part of any question in the whole benchmark at all",
}


def test_values_may_differ_but_not_their_use(spark):
    rows = [(i, t, "a", 0) for i, t in (COPIES | CLEAN).items()] + [(None, COPIES[1], None, 0), (1, COPIES[1], "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, hash string, item_id int")
    items = spark.createDataFrame([(9, QUESTION), (8, QUESTION), (7, None), (6, "short"), (None, "")], "item_id int, text string")
    found = find_leaks(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 8), (1, 8), (1, 8), (2, 8)]
    assert sorted(r.doc_id for r in remove_leaks(docs, items).collect()) == sorted(CLEAN)
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_names_at_the_start_of_sentences(spark):
    question = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"
    texts = [question.replace("Tom", "Sam"), "So:\n" + question.replace("Tom", "Ann").replace("5", "8"),
             "Tom has 3 apples. Tom sells 2 of them. Many apples does Tom not have."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, question)], "item_id int, text string")
    assert sorted(r.doc_id for r in find_leaks(docs, items).collect()) == [0, 1]


def test_questions_without_a_window_match_as_a_whole(spark):
    # Made-up questions: short, nearly all numbers, without spaces, longer than an anchor, and a single word.
    asked = ["What is 17 times 23?", "Add 1 2 3 4 5 6 7 8 9 10 11 12", "小明有三个苹果，他又买了五个，一共有几个？", "Why?",
             "who was the first of them to go?"]
    leaks = [f"before it, {q.lower()} And after" for q in asked[:3] + asked[4:]] + ["今天的题目：" + asked[2] + "请回答。", "why"]
    clean = ["what was 17 times 24", "Add 1 2 3 4 5 6 7 8 9 10 11 13", "小明有三个苹果，他又买了六个，一共有几个？", "and why not",
             "who was the first of them to stay"]
    docs = spark.createDataFrame(list(enumerate(leaks + clean)), "doc_id int, text string")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    found = {r.doc_id: r.item_id for r in find_leaks(docs, items).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 4, 4: 2, 5: 3}


def test_short_questions_with_other_values(spark):
    # Made-up questions; the pattern of each says which values have to be equal.
    number, name = r"\d+", r"[A-Z][a-z]+"
    asked = {
        "What is 17 times 23?": rf"\bwhat is (?!(\d+) times \1\b){number} times {number}\b",
        "What is 5 plus 5?": r"\bwhat is (\d+) plus \1\b",
        "Sam has 4 apples and buys 9.": rf"\b{name} has (?!(\d+) apples and buys \1\b){number} apples and buys {number}\b",
    }
    values = ["3", "17", "208"]
    texts = [f"{before}{text}{after}" for before in ("", "so: ", "Here is one.\n") for after in ("", " And more")
             for a in values for b in values
             for text in (f"What is {a} times {b}?", f"What is {a} plus {b}?", f"Tom has {a} apples and buys {b}.",
                          f"What is {a} minus {b}?", f"Tom has {a} apples and sells {b}.")]
    expected = {(i, n) for i, text in enumerate(texts) for n, pattern in enumerate(asked.values())
                if re.search(pattern, text, re.IGNORECASE)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(n, text) for n, text in enumerate(asked)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == expected


def test_verbatim_passages_in_tables(spark):
    plain = lambda t: re.sub(r"[^\w\s]", "", (t or "").lower()).split()
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        items = [plain(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        windows = {tuple(w[i:i + 10]) for w in items for i in range(len(w) - 9)}
        expected = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
                    if any(tuple(w[i:i + 10]) in windows for w in [plain(r.text)] for i in range(len(w) - 9))}
        assert {r.doc_id for r in decontamination_job(spark, folder).collect()} == expected and expected
