"""Curve order, equal shards and file pruning."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm.sharding import hilbert_index, shard_along_curve, sharding_job, write_shards
from tests.helpers import data_dir


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_curve_visits_neighbours(dimensions):
    cells = np.array(list(itertools.product(range(8), repeat=dimensions)))
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(len(cells)))
    path = cells[np.argsort(place)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_on_tables(spark, scale):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    rows = sharding_job(spark, data_dir(scale)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        body = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(body) + 8, zlib.crc32(body), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_odd_rows(spark):
    rows = [(i, None if i % 7 == 0 else "same", None if i % 5 == 0 else i, "x") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n int, shard string")
    placed = shard_along_curve(docs, ["lang", "n"], 8)
    assert sorted(Counter(r.shard for r in placed.collect()).values()) == [6] * 6 + [7] * 2
    assert shard_along_curve(docs.limit(0), ["lang", "n"], 8).count() == 0
    assert shard_along_curve(docs.limit(3), ["lang"], 8).count() == 3


def test_files_hold_every_row_and_few_values(spark, tmp_path):
    rows = [(None if i % 9 == 0 else i % 50, f"site-{i % 16:02d}", i * 37 % 1600, "text") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, text string")
    placed = shard_along_curve(docs, ["source", "size"], 16)
    write_shards(placed, f"{tmp_path}/shards")
    read = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(tuple(r) for r in read.select(docs.columns).collect()) == Counter(rows)
    # Sixteen sources by sixteen size classes: a run of 16 cells is a square of 4 by 4.
    held = defaultdict(lambda: (set(), set()))
    for r in read.collect():
        held[r.shard][0].add(int(r.source[-2:]))
        held[r.shard][1].add(r["size"] // 100)
    assert len(held) == 16
    assert all(len(values) <= 6 and max(values) - min(values) <= 6 for both in held.values() for values in both)
