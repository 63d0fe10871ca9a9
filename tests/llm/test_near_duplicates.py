"""Classes and links against all pairs compared one by one; texts made up for the test."""

import random
from collections import defaultdict

import pytest

from aerolith.llm import near_duplicates
from aerolith.llm.near_duplicates import bands_for, keep_one_of_each, near_duplicate_classes


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {t or "": grams(t) for _, t, *_ in rows}
    texts = sorted(sets)
    near = defaultdict(set)
    for i, a in enumerate(texts):
        for b in texts[:i]:
            union = len(sets[a] | sets[b])
            if union and len(sets[a] & sets[b]) / union >= 0.8:
                near[a].add(b)
                near[b].add(a)
    ids = defaultdict(list)
    for doc, text, *_ in rows:
        ids[text or ""].append(doc)
    result = []
    for doc, text, *_ in rows:
        reached, todo = {text or ""}, [text or ""]
        while todo:
            for other in near[todo.pop()] - reached:
                reached.add(other)
                todo.append(other)
        known = [d for t in reached for d in ids[t] if d is not None]
        result.append((doc, min(known, default=None), len(near[text or ""]), len(ids[text or ""])))
    return result


@pytest.mark.parametrize("tile", [512, 7])
def test_classes_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rng = random.Random(tile)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for family in range(6):
        base = [word() for _ in range(rng.randint(60, 160))]
        for _ in range(rng.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 3 % 500, " ".join(copy), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "one two", "x"), (903, "one  two", "x"), (904, rows[0][1], None),
             (None, rows[1][1], "x"), (None, "alone without an id", "x"), rows[2], rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = [tuple(r) for r in near_duplicate_classes(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    kept = keep_one_of_each(docs).collect()
    assert kept[0].asDict().keys() == {"doc_id", "text", "key"}
    classes = {r[1] for r in expected(rows)}
    assert sorted(map(repr, (r.doc_id for r in kept))) == sorted(map(repr, classes))


def test_bands_reach_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = bands_for(similarity, 0.999)
        assert 1 - (1 - similarity ** rows) ** bands >= 0.999 > 1 - (1 - similarity ** rows) ** (bands - 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(docs).count() == 0
    assert keep_one_of_each(docs).count() == 0
