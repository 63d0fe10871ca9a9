"""Encoding, packing and token files, compared with the tokenizer on whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerolith.llm.encoding import Encoder, default_tokenizer, tokenizer_definition
from aerolith.llm.packing import fullest, pack, packing_job, plan
from aerolith.llm.token_files import EliasFano, token_files_job
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(default_tokenizer())
    found.encode_special_tokens = True
    return found


def test_encoder_equals_tokenizer(tokenizer):
    rng = random.Random(1)
    parts = ["word", "it's", "é", "日本", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "x1,2!", "🙂", "...", "\0",
             "<|endoftext|>", "　", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(4000)] + [None, "", " a", "a " * 9000]
    encoder = Encoder(tokenizer_definition(default_tokenizer()))
    for _ in range(2):  # again with every word known
        got = []
        for _, ids, offsets in encoder.encode(pa.array(texts), end_id=2):
            got += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert got == [tokenizer.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]


def test_fullest_is_optimal():
    rng = random.Random(2)
    for _ in range(60):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room = rng.randint(1, 60)
        totals = {0}
        for k, n in counts.items():
            totals = {t + k * i for t in totals for i in range(n + 1) if t + k * i <= room}
        chosen = fullest(counts, room)
        assert sum(k * n for k, n in chosen.items()) == max(totals)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_plan_places_everything():
    rng = np.random.default_rng(3)
    counts = {int(k): int(n) for k, n in zip(*np.unique(rng.integers(1, 101, 5000), return_counts=True))}
    used = defaultdict(int)
    found = plan(counts, 100)
    for times, chosen in found:
        assert sum(k * n for k, n in chosen.items()) <= 100
        for k, n in chosen.items():
            used[k] += n * times
    assert used == counts
    assert sum(t for t, _ in found) <= 1.01 * sum(k * n for k, n in counts.items()) / 100 + 1


def check_places(rows, size):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(by_sequence)


def test_pack_odd_rows(spark):
    rows = [(i, n) for i, n in enumerate([5, 5, 5, 3, 2, 10, 10, None, 0, 11, 1])] + [(0, 5)] * 40
    got = pack(spark.createDataFrame(rows, "offset int, length int"), 10).collect()
    assert len(got) == len(rows)
    placed = [r for r in got if r.sequence_id is not None]
    assert sorted(r.length for r in placed) == sorted(n for _, n in rows if n and n <= 10)
    check_places(placed, 10)
    assert pack(spark.createDataFrame([], "id int, length int")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_on_tables(spark, tokenizer, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    ids = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4") for r in docs}
    start, expected = 0, []
    for doc in sorted(ids):
        expected.append((doc, start, len(ids[doc]), zlib.crc32(ids[doc].tobytes())))
        start += len(ids[doc])
    assert sorted(map(tuple, token_files_job(spark, folder).collect())) == expected

    pieces = packing_job(spark, folder).collect()
    found = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == found[r.doc_id] and (r.length == 1024 or r.piece == 0)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        found[r.doc_id] += r.length
    assert found == {k: len(v) for k, v in ids.items()}
    assert check_places(pieces, 1024) <= 1.01 * start / 1024 + 1


def test_elias_fano_round_trip():
    rng = np.random.default_rng(4)
    for n, most in ((1, 1), (1, 10**12), (1000, 3), (5000, 10**6), (300, 10**12)):
        values = np.sort(rng.integers(0, most, n))
        found = EliasFano.of(values)
        assert (found.select(np.arange(n)) == values).all()
        assert len(found.low) + len(found.high) <= n * (2 + max(1, np.log2(most / n))) / 8 + 9
    assert EliasFano.of(np.zeros(0)).count == 0


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    assert token_files_job(spark, folder).count() == 0
    assert packing_job(spark, folder).count() == 0
