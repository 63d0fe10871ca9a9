"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Every distinct text gets MinHash values over its word 5-grams, cut into bands.
Texts that agree in a whole band meet in the shuffle on band hashes.  The number of
bands and their rows follow from the recall asked for at the similarity threshold.
Each band group only links its members to its first text, so a large group costs as
many links as it has members.  Texts that hang together by such links are then
verified on their full n-gram sets.  The sets are packed into tiles of some hundred texts,
one row each; a task compares one or two tiles by bit operations and returns a row for each
tile, with the number of links of its texts and just the links that join groups found before.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.graph import connected_components
from aerolith.session import checkpoint_root

from .arrays import BYTE_CODES, Spans, scrambled, text_slices, words

NGRAM, SIMILARITY, RECALL = 5, 0.8, 0.9999
TILE = 512  # texts compared with each other in one go
_COLUMNS = 1 << 16
_TILE = ("component string, tile int, tiles int, keys array<string>, sizes array<int>, roots array<int>, "
         "n_links array<bigint>, grams binary")
_TILE_ARROW = pa.schema([("component", pa.string()), ("tile", pa.int32()), ("tiles", pa.int32()), ("keys", pa.list_(pa.string())),
                         ("sizes", pa.list_(pa.int32())), ("roots", pa.list_(pa.int32())), ("n_links", pa.list_(pa.int64())),
                         ("grams", pa.binary())])
_EDGES = pa.list_(pa.struct([("src", pa.string()), ("dst", pa.string())]))


def bands_for(similarity: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """Bands and rows so that a pair of this similarity shares a band with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows


def ngrams(text: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the word n-grams of every text, and their offsets.

    A text with fewer words has one n-gram of all of them; one without words has none.
    """
    start, end, of_words = words(text, offsets)
    spans = Spans(Spans(BYTE_CODES[text]).of(start, end))
    count = np.diff(of_words)
    grams = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    until = np.append(0, np.cumsum(grams))
    first = np.repeat(of_words[:-1] - until[:-1], grams) + np.arange(until[-1])
    return spans.of(first, first + np.repeat(np.minimum(count, size), grams)), until


def _band_hashes(grams: np.ndarray, until: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of every text that has n-grams."""
    filled = until[:-1][np.diff(until) > 0]
    result = np.zeros((len(filled), bands), np.uint64)
    if not len(filled):
        return result
    seeds = scrambled(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).reshape(-1, 2)
    for i, (mask, factor) in enumerate(seeds):
        least = np.minimum.reduceat((grams ^ mask) * (factor | np.uint64(1)), filled)
        result[:, i // rows] = scrambled(result[:, i // rows] + least + np.uint64(i))
    return result


def _links(sets: list[np.ndarray], split: int, similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets, one before and one from ``split`` on, have this Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], number[column[use]]
    common = np.zeros((split, len(sets) - split), np.int64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        width = min(_COLUMNS, int(shared.sum()) - low)
        present = np.zeros((len(sets), -(-width // 64) * 64), bool)
        present[owner[a:b], column[a:b] - low] = True
        bits = np.packbits(present, axis=1).view(np.uint64)
        for i in range(split):
            common[i] += np.bitwise_count(bits[split:] & bits[i]).sum(axis=1, dtype=np.int64)
    return common >= similarity * (size[:split, None] + size[split:] - common) - 1e-9


def _roots(links: np.ndarray) -> np.ndarray:
    """Smallest member that each one hangs together with."""
    label = np.arange(len(links))
    while True:
        least = np.minimum(label, np.where(links, label, len(links)).min(axis=1, initial=len(links)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _pack(table: pa.Table, similarity: float, size: int) -> pa.Table:
    """Tiles of texts as one row each: keys, n-gram sets, links among them and what hangs together by these."""
    tile = np.array([f"{c} {t}" for c, t in zip(table["component"].to_pylist(), table["tile"].to_pylist())], object)
    keys = np.array(table["key"].to_pylist(), object)
    sets: list[np.ndarray] = []
    for _, text, offsets in text_slices(table["text"]):
        grams, until = ngrams(text, offsets, size)
        sets += [np.unique(grams[a:b]) for a, b in zip(until[:-1], until[1:])]
    rows = []
    order = np.lexsort((keys, tile))
    for members in np.split(order, np.flatnonzero(tile[order][1:] != tile[order][:-1]) + 1):
        here = [sets[i] for i in members]
        links = _links(here + here, len(here), similarity)
        np.fill_diagonal(links, False)
        root = _roots(links)
        first = int(members[0])
        rows.append({**{c: table[c][first].as_py() for c in ("component", "tile", "tiles")}, "keys": keys[members].tolist(),
                     "sizes": [len(s) for s in here], "roots": root.tolist(), "n_links": links.sum(axis=1).tolist(),
                     # A tile that makes up its component meets no other.
                     "grams": np.concatenate(here).tobytes() if table["tiles"][first].as_py() > 1 else b""})
    return pa.Table.from_pylist(rows, _TILE_ARROW)


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the texts of two tiles: their number for each text, and a few that join the tiles' groups."""
    if table.num_rows < 2:  # chance has left the other tile without texts
        return pa.table({"component": table["component"], "tile": table["tile"], "n_links": table["n_links"].combine_chunks().take(
            pa.array([None] * table.num_rows, pa.int32())), "edges": pa.array([[]] * table.num_rows, _EDGES)})
    one, two = table.sort_by("tile").to_pylist()
    sets = [s for t in (one, two) for s in np.split(np.frombuffer(t["grams"], np.uint64), np.cumsum(t["sizes"])[:-1])]
    split = len(one["keys"])
    links = _links(sets, split, similarity)
    keys = one["keys"] + two["keys"]
    # Groups within each tile are known: only their roots need to be joined.
    a, b = np.nonzero(links)
    pairs = np.unique(np.stack([np.array(one["roots"])[a], np.array(two["roots"])[b] + split], 1), axis=0)
    roots, place = np.unique(pairs, return_inverse=True)
    joined = np.zeros((len(roots), len(roots)), bool)
    place = place.reshape(-1, 2)
    joined[place[:, 0], place[:, 1]] = joined[place[:, 1], place[:, 0]] = True
    edges = [{"src": keys[x], "dst": keys[y]} for x, y in zip(roots, roots[_roots(joined)]) if x != y]
    return pa.table({"component": [one["component"]] * 2, "tile": pa.array([one["tile"], two["tile"]], pa.int32()),
                     "n_links": pa.array([links.sum(axis=1).tolist(), links.sum(axis=0).tolist()], pa.list_(pa.int64())),
                     "edges": pa.array([edges, []], _EDGES)})


def _add_links(table: pa.Table) -> pa.Table:
    """Number of links of each text of a tile, over all comparisons of the tile."""
    keys = next(k for k in table["keys"].to_pylist() if k)
    return pa.table({"key": keys, "n_links": np.sum(table["n_links"].to_pylist(), axis=0)})


def _text_key(text: str):
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def similar_texts(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL,
                  ngram: int = NGRAM) -> DataFrame:
    """Texts with near-duplicates: ``key`` (MD5 of the text), ``component`` and ``n_links``.

    Texts are linked if the Jaccard similarity of their sets of word n-grams reaches
    ``similarity``; a component holds what hangs together by links, and ``n_links`` counts the
    other texts that a text is linked to.  A null text counts as empty; texts without words
    have no links.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bands, rows = bands_for(similarity, recall)

    def sign(batches):
        for batch in batches:
            for first, body, offsets in text_slices(batch.column(1)):
                grams, until = ngrams(body, offsets, ngram)
                hashes = _band_hashes(grams, until, bands, rows).view(np.int64)
                filled = np.flatnonzero(np.diff(until))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + filled)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * bands),
                                              pa.array(hashes.ravel()))], ["key", "bands"])

    keyed = docs.select(_text_key(text).alias("key"), F.col(text).alias("text"))
    signed = keyed.mapInArrow(sign, "key string, bands array<bigint>").dropDuplicates(["key"]).checkpoint()
    entries = signed.select("key", F.explode("bands").alias("band"))
    first = entries.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("_last")).where("first != _last")
    # A text links to the smallest first text of its bands, and so do the other first texts.
    hits = entries.join(first, "band").groupBy("key").agg(F.min("first").alias("dst"), F.collect_set("first").alias("firsts"))
    edges = (hits.select(F.explode(F.array_union(F.array("key"), "firsts")).alias("src"), "dst")
             .where("src != dst").distinct().checkpoint())
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    members = connected_components(vertices, edges).select(F.col("id").alias("key"), F.col("label").alias("component"))

    tiles = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Small groups share a task, a large one has a task for each of its tiles.
    spread = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(4 * parts)).cast("string")).otherwise(F.col("component"))
    placed = (members.join(tiles, "component")
              .join(keyed.dropDuplicates(["key"]), "key")
              .select("key", "component", "text", "tiles", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int").alias("tile"),
                      spread.alias("spread")))
    packed = placed.groupBy("spread", "tile").applyInArrow(lambda table: _pack(table, similarity, ngram), _TILE).checkpoint()
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile")))
    pairs = packed.where("tiles > 1").select("component", "tile", "keys", "sizes", "roots", "grams", other.alias("other"))
    compared = pairs.groupBy("component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).applyInArrow(
        lambda table: _compare(table, similarity),
        "component string, tile int, n_links array<bigint>, edges array<struct<src:string,dst:string>>").checkpoint()
    alone = packed.where("tiles = 1").select(F.inline(F.arrays_zip("keys", "n_links")).alias("key", "n_links"))
    shared = packed.where("tiles > 1").select("component", "tile", "keys", "n_links").unionByName(
        compared.select("component", "tile", F.array().cast("array<string>").alias("keys"), "n_links"))
    links = alone.unionByName(shared.groupBy("component", "tile").applyInArrow(_add_links, "key string, n_links long")).where("n_links > 0")
    within = packed.select(F.explode(F.transform("keys", lambda k, i: F.struct(
        k.alias("src"), F.get("keys", F.get("roots", i)).alias("dst")))).alias("edge")).select("edge.*").where("src != dst")
    true_edges = within.unionByName(compared.select(F.inline("edges")))
    labels = connected_components(links.select(F.col("key").alias("id")), true_edges)
    return links.join(labels.select(F.col("id").alias("key"), F.col("label").alias("component")), "key")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest id of the documents that hang together by near-duplicates or
    equal texts; ``n_links`` counts other texts at least as similar as asked for, and
    ``n_copies`` the documents with the same text.  Ids may repeat or be null; a class without
    any id has none.  An empty table gives an empty result.
    """
    found = similar_texts(docs, text, **options)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), _text_key(text).alias("key"))
    texts = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")).join(
        found, "key", "left").withColumn("component", F.coalesce("component", "key"))
    classes = texts.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return keyed.join(texts.join(classes, "component"), "key").select(
        "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document of each class: the one with the smallest id."""
    found = similar_texts(docs, text, **options)
    keyed = docs.select(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id")).alias("at"),
                        _text_key(text).alias("_key"), F.struct(*docs.columns).alias("row"))
    texts = keyed.groupBy("_key").agg(F.min("at").alias("at")).join(found.withColumnRenamed("key", "_key"), "_key", "left")
    kept = texts.groupBy(F.coalesce("component", "_key").alias("component")).agg(
        F.min(F.struct("at", "_key")).alias("kept")).select("kept.*")
    # Rows that agree in id and text are one document.
    return keyed.join(kept, ["_key", "at"]).dropDuplicates(["_key"]).select("row.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near-duplicates and its number of links."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
