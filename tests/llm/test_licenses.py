"""Licence rules on texts with known answers, and against running every rule on every text."""

import random
import re

import pytest

from aerolith.llm.license_rules import signatures
from aerolith.llm.licenses import find_licenses, licenses_job, settled
from tests.helpers import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def phrases_of(words):
    return [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i:i + len(phrase)]) == phrase]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_counts_fixed_phrases(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    rows = licenses_job(spark, data_dir(scale)).collect()
    for r in rows:
        words = words_of(texts[r.doc_id])
        found = phrases_of(words)
        places = [i for i, _ in found]
        assert tuple(r)[1:6] == (len(words), len(found), min(places, default=None), max(places, default=None),
                                 ",".join(sorted({label for _, label in found})))
        assert {label for _, label in found} <= set(r.labels.split(",")) and (r.score > 0) == (r.labels != "")
    labels = {label for r in rows for label in r.labels.split(",")}
    assert {"apache-2.0", "mit", "gpl-3.0", "cc-by-nc-4.0"} <= labels


# Made-up statements and the labels that they should get.
STATEMENTS = {
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "This is free software under the GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Published under the terms of the GNU AGPL v3.": "agpl-3.0",
    "CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
    "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3.0",
    "released into the public domain": "public-domain",
    "Copyright (c) 2019 Nobody. All rights reserved.": "copyright,reserved",
    "Unauthorised copying of this file is strictly prohibited": "proprietary",
    "The SIL Open Font License, version 1.1": "sil-ofl-1.1",
    "er fährt mit der Lizenz zum Bahnhof; the general met the public": "",
    "cc\nby": "cc-by", "cc.bye": "", "CC BYé": "", None: "", "": "", "...": "",
}


def test_known_statements(spark):
    rows = [(i, text, "mine") for i, text in enumerate(STATEMENTS)]
    docs = spark.createDataFrame(rows * 2 + [(99, "word " * 400_000 + "CC BY", "mine")], "n int, text string, licenses string")
    found = find_licenses(docs).collect()
    assert len(found) == 2 * len(rows) + 1
    for r in found:
        if r.n == 99:
            assert {(x.label, x.first_word, x.end_word) for x in r.licenses} == {("cc-by", 400_000, 400_002)}
        else:
            assert ",".join(sorted({x.label for x in r.licenses})) == STATEMENTS[r.text], r.text
    assert find_licenses(docs.limit(0)).count() == 0


def test_gates_lose_nothing(spark):
    """Texts thrown together from the words of all patterns give what all rules find without gates."""
    rules = signatures()
    assert len(rules) > 300
    patterns = [re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])") for rule in rules]
    words = sorted({w for rule in rules for w in re.findall(r"[a-z0-9]+", re.sub(r"\{.*?\}", "", rule.pattern))})
    dice = random.Random(5)

    def sample(pattern):  # a string that may match: each group or option once, or left out
        text = re.sub(r"\.\{0,\d+\}\?", " x ", pattern).replace("[cs]", "s").replace("[sz]", "z")
        text = text.replace("(19|20)[0-9]{2}", "2020")
        text = re.sub(r"([ a-z0-9])\?", lambda m: dice.choice([m[1], ""]), text)
        while "(" in text:
            text = re.sub(r"\(([^()]*)\)(\??)", lambda m: "" if m[2] and dice.random() < 0.5 else dice.choice(m[1].split("|")), text)
        return dice.choice(text.split("|"))

    texts = [" ".join(sample(dice.choice(rules).pattern) if dice.random() < 0.6 else dice.choice(words) for _ in range(12)) for _ in range(1500)]
    texts = [" ".join(words_of(text)) for text in texts]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    matched = set()
    for r in find_licenses(docs).collect():
        every = [(*m.span(), i) for i, p in enumerate(patterns) for m in p.finditer(r.text)]
        kept = settled([x for x in every if not rules[x[2]].always]) + [x for x in every if rules[x[2]].always]
        matched |= {x[2] for x in every}
        assert sorted((rules[i].label, r.text[:a].count(" "), r.text[:b].count(" ") + 1) for a, b, i in kept) == sorted(
            (x.label, x.first_word, x.end_word) for x in r.licenses), r.text
    assert len(matched) > 0.8 * len(rules)


def test_overlaps_are_settled():
    assert settled([(0, 9, 5), (2, 5, 0), (8, 12, 1), (20, 24, 3), (20, 24, 2)]) == [(8, 12, 1), (20, 24, 2)]
    assert settled([(0, 5, 1), (5, 9, 0), (4, 6, 2)]) == [(0, 5, 1), (5, 9, 0)]
