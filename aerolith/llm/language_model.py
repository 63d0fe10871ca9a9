"""Score texts with an n-gram model kept as a weighted automaton with failure arcs.

The model is a bigram model with Dirichlet smoothing: the chance of word w after word s
is ``(pairs(s, w) + PRIOR * chance(w)) / (count(s) + PRIOR)``.  Every word is a state;
reading a word that has followed it in training takes an arc with that probability, any
other word takes the failure arc to the root, weighted ``PRIOR / (count(s) + PRIOR)``, and
is read there.  What discounting takes from the words seen in training goes to unseen ones, of
which there are taken to be as many: each gets the chance of a word seen once.  One traversal from left to right carries
the state and adds up log-probabilities.

The counts cover every word and pair of the whole training corpus and are never gathered
in one place: blocks of documents ask buckets for the counts of their own words and pairs
(see ``blocks``), and so hold exactly the part of the automaton that their texts can reach.
Pairs are dealt by both words, so the followers of a very frequent word spread over all buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import BYTE_CODES, MULTIPLIER, Spans, scrambled, text_slices, words
from .blocks import bucket_edges, in_blocks
from .toxicity import fold

DISCOUNT = 0.5
PRIOR = 1000  # how many observations the word counts weigh, beside the pairs after a word
IS_WORD = np.uint64(1)  # the lowest bit of a key tells words from pairs
END = scrambled(np.array([7], np.uint64))[0] | IS_WORD
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_COUNTS = "bucket int, block int, keys binary, counts binary"
_TOTALS = "block int, bucket int, counts binary, tokens long, types long"
_SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class Automaton:
    """States with arcs by word; a word without an arc follows the failure arc to the root.

    ``arcs`` are sorted values ``state << 32 | word``.  State 0 is the root: it reads any word.
    """

    def __init__(self, root: np.ndarray, target: np.ndarray, failure: np.ndarray, arcs: np.ndarray, weight: np.ndarray):
        self.root, self.target, self.failure, self.arcs, self.weight = root, target, failure, arcs, weight

    def traverse(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-probability of every text; all texts of a slice advance together, word by word."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, left = offsets[:-1][order], np.sort(length)
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order))
        for step in range(int(length.max(initial=0))):
            active = len(order) - int(np.searchsorted(left, step, "right"))
            word, here = tokens[begin[:active] + step], state[:active]
            if len(self.arcs):
                key = here << 32 | word
                at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
                total[:active] += np.where(self.arcs[at] == key, self.weight[at], self.failure[here] + self.root[word])
            else:
                total[:active] += self.failure[here] + self.root[word]
            state[:active] = self.target[word]
        result = np.empty(len(order))
        result[order] = total
        return result


def _tokens(table: pa.Table, text: str):
    """(first row, codes of all words and ends, offsets of each text's tokens, trained or not) of a block's slices."""
    row = table["row"].combine_chunks()
    row = row if isinstance(row, pa.StructArray) else pa.concat_arrays(row.chunks)
    trained = np.asarray(row.field("_train").fill_null(False).to_numpy(zero_copy_only=False), bool)
    for first, body, offsets in text_slices(row.field(text)):
        body = _LOWER[body]
        start, end, of_words = words(body, offsets)
        codes = np.insert(Spans(BYTE_CODES[body]).of(start, end) | IS_WORD, of_words[1:], END)
        count = np.diff(of_words) + 1
        yield first, codes, np.append(0, np.cumsum(count)), np.repeat(trained[first:first + len(count)], count)


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of their counts, and which of them each given key is."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(inverse, np.concatenate(counts), len(key)).astype(np.int64), inverse


def _packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: small numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """The numbers in each row of a column of packed ones."""
    size = np.dtype(dtype).itemsize
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, len(x) // size).T).view(dtype).ravel()
            for x in column.to_pylist()]


def _vocabulary(table: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct tokens and how often its training texts hold them."""
    parts = [_added([codes], [trained])[:2] for _, codes, _, trained in _tokens(table, text)]
    return _added([k for k, _ in parts], [c for _, c in parts])[:2]


def _pairs(table: pa.Table, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct pairs ``word << 32 | next word`` of places in its vocabulary, and their training counts."""
    parts = []
    for _, codes, offsets, trained in _tokens(table, text):
        word = np.searchsorted(vocabulary, codes).astype(np.uint64)
        follows = np.ones(len(word), bool)
        follows[offsets[:-1]] = False
        at = np.flatnonzero(follows)
        parts.append(_added([word[at - 1] << np.uint64(32) | word[at]], [trained[at]])[:2])
    return _added([k for k, _ in parts], [c for _, c in parts])[:2]


def _pair_keys(vocabulary: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The corpus-wide keys of a block's pairs."""
    before, word = vocabulary[pairs >> np.uint64(32)], vocabulary[pairs & np.uint64(0xFFFFFFFF)]
    return scrambled(before * np.uint64(MULTIPLIER) + word) & ~IS_WORD


def score_texts(docs: DataFrame, train: Column, text: str = "text", doc_id: str = "doc_id",
                prior: float = PRIOR) -> DataFrame:
    """Score every text with a model of those for which ``train`` holds.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; every
    text ends with an end token, so a null or empty text has one token.  Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-half smoothed word counts) and ``score`` (log10 probability by the automaton); input
    columns of those names are replaced.  A null ``train`` counts as false.  Without training
    texts ``score`` is 0 for every text, since nothing tells words apart.  An empty table gives an
    empty result.
    """
    names = [c for c in docs.columns if c not in _SCORES]
    blocked, blocks = in_blocks(docs.select(*names, train.alias("_train")), doc_id, text)

    def count(table: pa.Table) -> pa.Table:
        vocabulary, of_words = _vocabulary(table, text)
        pairs, of_pairs = _pairs(table, text, vocabulary)
        key, number = np.append(vocabulary, _pair_keys(vocabulary, pairs)), np.append(of_words, of_pairs)
        order = np.argsort(key)
        key, number = key[order], number[order]
        bucket, edge = bucket_edges(key, blocks)
        cuts = list(zip(edge[:-1], edge[1:]))
        return pa.table({
            "bucket": pa.array(bucket.astype(np.int32)),
            "block": pa.array([table["block"][0].as_py()] * len(cuts), pa.int32()),
            "keys": pa.array([_packed(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
            "counts": pa.array([_packed(number[a:b].astype(np.uint32)) for a, b in cuts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(steps) for steps in _unpacked(table["keys"], np.uint64)]
        key, total, inverse = _added(asked, _unpacked(table["counts"], np.uint32))
        of_words = total[key & IS_WORD == IS_WORD]
        edge = np.append(0, np.cumsum([len(x) for x in asked]))
        answer = [_packed(total[inverse[a:b]]) for a, b in zip(edge[:-1], edge[1:])]
        rows = len(answer)
        return pa.table({  # the last row is for nobody: it tells the totals of the bucket
            "block": pa.array([*table["block"].to_pylist(), -1], pa.int32()),
            "bucket": pa.array([*table["bucket"].to_pylist(), -1], pa.int32()),
            "counts": pa.array([*answer, b""], pa.binary()),
            "tokens": pa.array([0] * rows + [int(of_words.sum())]), "types": pa.array([0] * rows + [int((of_words > 0).sum())])})

    def judge(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return pa.table({"row": left["row"], **{c: pa.array([], pa.float64()) for c in _SCORES}})
        vocabulary, _ = _vocabulary(left, text)
        pairs, _ = _pairs(left, text, vocabulary)
        tokens, types = (max(right[c].to_pylist()) for c in ("tokens", "types"))
        answers = np.concatenate(_unpacked(right.sort_by("bucket")["counts"], np.int64))
        number = np.empty(len(answers), np.int64)
        number[np.argsort(np.append(vocabulary, _pair_keys(vocabulary, pairs)))] = answers
        counts, followed = number[:len(vocabulary)], number[len(vocabulary):]
        # Chances at the root: discounted counts; as many unseen words as seen ones share what that leaves.
        share = max(tokens, 1)
        root = np.where(counts > 0, (counts - DISCOUNT) / share, DISCOUNT / share if tokens else 1.0)
        failure = np.append(0, np.log10(prior / (counts + prior)))
        pairs, followed = pairs[followed > 0].astype(np.int64), followed[followed > 0]
        state, word = pairs >> 32, pairs & 0xFFFFFFFF
        weight = np.log10((followed + prior * root[word]) / (counts[state] + prior))
        target = np.where(vocabulary != END, np.arange(len(vocabulary)) + 1, 0)
        automaton = Automaton(np.log10(root), target, failure, state + 1 << 32 | word, weight)
        base = np.log10((counts + 0.5) / (tokens + 0.5 * (types + 1)))
        results = []
        for _, codes, offsets, _ in _tokens(left, text):
            at = np.searchsorted(vocabulary, codes)
            sizes = np.diff(offsets)
            results.append(np.stack([sizes, np.add.reduceat((counts[at] > 0).astype(float), offsets[:-1]),
                                     np.full(len(sizes), tokens), np.add.reduceat(base[at], offsets[:-1]),
                                     automaton.traverse(at, offsets)]))
        columns = np.concatenate(results, axis=1)
        return pa.table({"row": left["row"], **{c: pa.array(x) for c, x in zip(_SCORES, columns)}})

    by_block = blocked.groupBy("block")
    counted = by_block.applyInArrow(count, _COUNTS).groupBy("bucket").applyInArrow(add, _TOTALS)
    # The totals are one row; each block gets a copy of it beside its own counts.
    totals = counted.where("block < 0").agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(-1).alias("bucket"),
        F.lit(b"").alias("counts"), F.coalesce("tokens", F.lit(0)).alias("tokens"), F.coalesce("types", F.lit(0)).alias("types"))
    answers = counted.where("block >= 0").unionByName(totals)
    schema = StructType([blocked.schema["row"]])
    for name in _SCORES:
        schema = schema.add(name, "double")
    found = by_block.cogroup(answers.groupBy("block")).applyInArrow(judge, schema)
    return found.select(*[F.col("row").getField(c).alias(c) for c in names],
                        *[F.col(c).cast("long").alias(c) for c in _SCORES[:3]], *_SCORES[3:])


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: token counts and log-probabilities by a model of the documents outside one fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, fold() != 1).select("doc_id", (fold() == 1).alias("held_out"), *_SCORES)
