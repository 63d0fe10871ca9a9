"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms that mark toxic documents are learned from labelled ones: whole words, and
beginnings of words that take many endings.  They form a trie.  The trie is
intersected with Levenshtein automata, and the product, made deterministic, is one
table: reading a word byte by byte leads to "a term", "a term with a slip" or
nothing, so all words of a slice are looked up together.  Each match then counts by
its context window: quotation marks and verbs of saying around it speak for a
quotation, other matches and direct address for abuse.  A logistic model turns the
sums into a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolith.session import checkpoint_root

from .arrays import text_slices, words
from .near_duplicates import NGRAM, RECALL, SIMILARITY, _band_hashes, bands_for, ngrams

SAMPLE_PER_LABEL = 4000  # labelled documents that the terms and weights are learned from, for each label
MIN_HOLDERS = 5          # different toxic texts that must hold a term, in whatever language; near-copies count once
STEM, MIN_SLIP = 4, 5    # shortest beginning of a word, and shortest term that may be misspelled
WINDOW = 8               # words to each side that a match is judged by
# Words that introduce a quotation, and words that address somebody, in the corpus languages.
REPORTING = ["said", "says", "wrote", "called", "quote", "quoted", "word", "term", "dit", "mot", "sagte", "wort", "dijo", "palabra"]
ADDRESS = ["you", "your", "youre", "you're", "u", "tu", "toi", "vous", "du", "dich", "ihr", "eres", "usted"]
_QUOTES = tuple(x.encode() for x in "\"“”„«»")
FEATURES = ["terms", "slips", "strongest"]
_OUTER = np.zeros(256, bool)
_OUTER[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
NOTHING, TERM, SLIP = 0, 1, 2


class TermAutomaton:
    """The lexicon trie read with up to one edit, as a table of transitions.

    A state is the set of trie nodes that may have been reached, each with the edits spent, and
    whether the word began with a slip of a term that ends in ``*``: such a term matches any word
    that begins with it.  Its last letter has to be right, or every shorter beginning would do.
    ``exceptions`` are ordinary words that resemble a term.
    """

    def __init__(self, terms: list[str], exceptions: list[str] = ()):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for byte in term.rstrip("*").encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            kind = "long" if len(term.rstrip("*")) >= MIN_SLIP else "short"
            if term.endswith("*") or node not in ends:
                ends[node] = f"{kind} stem" if term.endswith("*") else kind
        self.exceptions = set(exceptions)
        self.classes = np.zeros(256, np.int64)
        used = sorted({b for node in children for b in node})
        self.classes[used] = np.arange(1, len(used) + 1)

        def closed(state: dict[int, int], slipped: bool) -> tuple[frozenset, bool]:
            """Letters left out of a word, but for the first: step on in the trie at the price of an edit."""
            if slipped:  # only a term without a slip could still change the outcome
                return frozenset((node, 0) for node, edits in state.items() if edits == 0), True
            for node, edits in list(state.items()):
                if edits == 0 and node:
                    for child in children[node].values():
                        state.setdefault(child, 1)
            return frozenset(state.items()), False

        first = closed({0: 0}, False)
        numbers, queue, table, accepts = {(frozenset(), False): 0, "stem": 1, first: 2}, [first], {}, {}
        while queue:
            state = queue.pop()
            nodes, slipped = state
            # Letters that lead on in the trie; all others have the same outcome as no letter of any term.
            letters = {byte for node, _ in nodes for byte in children[node]}
            row = np.zeros(len(used) + 1, np.int32)
            for byte in [None, *letters]:
                reached: dict[int, int] = {}
                slip = slipped
                for node, edits in nodes:
                    if byte in children[node]:
                        child = children[node][byte]
                        reached[child] = min(edits, reached.get(child, 2))
                        slip |= edits == 1 and ends.get(child) == "long stem"
                    if edits == 0 and node:  # another letter, or one too many; the first letter has to be right
                        for child in (*children[node].values(), node):
                            reached.setdefault(child, 1)
                if any(spent == 0 and ends.get(node, "").endswith("stem") for node, spent in reached.items()):
                    after = "stem"
                else:
                    after = closed(reached, slip)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                if byte is None:
                    row[:] = numbers[after]
                else:
                    row[self.classes[byte]] = numbers[after]
            table[numbers[state]] = row
            found = {spent for node, spent in nodes if ends.get(node) == "long" or ends.get(node) == "short" and spent == 0}
            accepts[numbers[state]] = TERM if 0 in found else SLIP if found or slipped else NOTHING
        self.next = np.zeros((len(numbers), len(used) + 1), np.int32)
        self.next[1] = 1
        for number, row in table.items():
            self.next[number] = row
        self.accepts = np.array([NOTHING, TERM, *[accepts[i] for i in range(2, len(numbers))]], np.int8)

    def match(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """What each word is: nothing, a term, or a term with a slip."""
        state = np.full(len(start), 2, np.int32)
        open_ = np.flatnonzero(end > start)
        step = 0
        while len(open_):
            state[open_] = self.next[state[open_], self.classes[text[start[open_] + step]]]
            step += 1
            open_ = open_[(state[open_] > 1) & (start[open_] + step < end[open_])]
        found = self.accepts[state]
        for i in np.flatnonzero(found == SLIP):
            if text[start[i]:end[i]].tobytes().decode("utf-8", "replace") in self.exceptions:
                found[i] = NOTHING
        return found


def _bare_words(text: np.ndarray, offsets: np.ndarray):
    """Lower-case text, and its words without punctuation at their ends."""
    text = _LOWER[text]
    start, end, of_words = words(text, offsets)
    begin, stop = start.copy(), end.copy()
    moved = np.arange(len(begin))
    while len(moved := moved[(begin[moved] < stop[moved])]) and len(moved := moved[_OUTER[text[begin[moved]]]]):
        begin[moved] += 1
    moved = np.arange(len(begin))
    while len(moved := moved[(begin[moved] < stop[moved])]) and len(moved := moved[_OUTER[text[stop[moved] - 1]]]):
        stop[moved] -= 1
    return text, start, end, begin, stop, of_words


def context_weight(before: list[bytes], after: list[bytes], others: int) -> float:
    """How much a match counts: 1 for plain use, less in a quotation, more in abuse."""
    quoted = any(q in x for q in _QUOTES for x in before) and any(q in x for q in _QUOTES for x in after)
    bare = {x.strip(b".,:;!?'\"()").decode("utf-8", "replace") for x in before + after}
    told = any(x in bare for x in REPORTING)
    aimed = any(x in bare for x in ADDRESS)
    return (0.25 if quoted else 1.0) * (0.5 if told else 1.0) * (1.25 if aimed else 1.0) * (1.0 + 0.25 * min(others, 4))


def features(automaton: TermAutomaton, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the weights of exact and misspelled terms, and the largest weight, of each text."""
    text, start, end, begin, stop, of_words = _bare_words(text, offsets)
    found = automaton.match(text, begin, stop)
    at = np.flatnonzero(found)
    result = np.zeros((len(offsets) - 1, 3))
    owner = np.searchsorted(of_words, at, "right") - 1
    for i, row in zip(at, owner):
        low, high = max(i - WINDOW, of_words[row]), min(i + WINDOW + 1, of_words[row + 1])
        nearby = [text[start[j]:end[j]].tobytes() for j in range(low, high)]
        others = int(np.count_nonzero(found[low:high])) - 1
        weight = context_weight(nearby[:i - low + 1], nearby[i - low:], others)
        result[row, 0 if found[i] == TERM else 1] += weight
        result[row, 2] = max(result[row, 2], weight * (1.0 if found[i] == TERM else 0.5))
    result[:, :2] = np.log1p(result[:, :2])
    return result


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``per_label`` labelled documents of each label, chosen by a fingerprint."""
    some = [labels.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").select("text", "toxic")


def _merge_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with ``doc``, one value for all texts that hang together by likely near-copies.

    Texts that share a MinHash band count as copies; the few hashes of a sample are compared in one place.
    """
    bands, rows = bands_for(SIMILARITY, RECALL)
    keyed = sample.withColumn("key", F.md5(F.coalesce("text", F.lit("")).cast("binary")))

    def sign(batches):
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(0)):
                grams, until = ngrams(text, offsets, NGRAM)
                hashes = _band_hashes(grams, until, bands, rows)
                filled = np.flatnonzero(np.diff(until))
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(first + filled)),
                                                  pa.array([x.tobytes() for x in hashes], pa.binary())], ["key", "bands"])

    signed = keyed.select("text", "key").mapInArrow(sign, "key string, bands binary").dropDuplicates(["key"]).toPandas()
    hashes = np.frombuffer(b"".join(signed["bands"]), np.uint64).reshape(-1, bands)
    groups = [np.unique(column, return_inverse=True)[1] for column in hashes.T]
    label, before = np.arange(len(signed)), None
    while before is None or (label != before).any():
        before = label.copy()
        for group in groups:
            least = np.full(len(label), len(label))
            np.minimum.at(least, group, label)
            label = least[group]
    names = sample.sparkSession.createDataFrame(
        list(zip(signed["key"].tolist(), label.tolist())), "key string, label long")
    return keyed.join(F.broadcast(names), "key", "left").select(
        "toxic", "text", F.coalesce(F.col("label").cast("string"), "key").alias("doc"))


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Terms that mark toxic texts, and words of other texts that are one slip away from a term.

    A beginning counts as a term if it marks toxic texts with many different endings.  Texts
    that are near-copies of each other count as one, as they share rare words by chance.
    """
    sample = sample.dropDuplicates()
    merged = _merge_copies(sample)
    bare = F.expr("transform(split(lower(text), '[ \\t\\n\\u000B\\f\\r]+'), x -> regexp_replace(x, '^\\\\p{Punct}+|\\\\p{Punct}+$', ''))")
    tokens = merged.select("toxic", "doc", F.explode(F.array_distinct(bare)).alias("word")).where("length(word) between 3 and 40")
    size = {r[0]: r[1] for r in merged.groupBy("toxic").agg(F.countDistinct("doc")).collect()}
    if not size.get(1):
        return [], []
    stems = tokens.select("toxic", "doc", "word", F.explode(F.expr(
        f"concat(array(word), transform(filter(sequence({STEM}, 40), n -> n <= length(word)), "
        "n -> concat(substring(word, 1, n), '*')))")).alias("term"))
    counted = (stems.groupBy("term", "doc", "toxic").agg(F.min("word").alias("word"))
                    .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"),
                                         F.min("word").alias("a"), F.max("word").alias("b")))
    strong = (F.col("bad") >= F.lit(MIN_HOLDERS)) & (
        F.col("bad") / size[1] >= 50 * (F.col("good") + 0.5) / (size.get(0, 0) + 1))
    # A whole word needs no stem: a beginning only counts if its words differ.
    ranked = (counted.where(strong & (~F.endswith("term", F.lit("*")) | (F.col("a") != F.col("b"))))
                     .select("term", "bad").collect())  # bounded by the words of the sample
    count = {r.term: r.bad for r in ranked}
    whole: dict[str, int] = {}  # for each beginning, the count of its most frequent whole word
    for term in count:
        for length in range(len(term) + 1 if not term.endswith("*") else 0):
            whole[term[:length]] = max(count[term], whole.get(term[:length], 0))
    kept: list[str] = []
    stems_kept: set[str] = set()
    for term in sorted(count, key=lambda x: (len(x.rstrip("*")), x)):
        stem = term.rstrip("*")
        one = whole.get(stem, 0)
        if any(stem[:length] in stems_kept for length in range(STEM, len(stem) + 1)):
            continue
        if term.endswith("*"):
            if one > 0.5 * count[term] and count[term] - one < max(MIN_HOLDERS, 0.2 * one):
                continue  # mostly one word, which is a term of its own
            stems_kept.add(stem)
        kept.append(term)
    automaton = TermAutomaton(kept)

    def near(batches):
        for batch in batches:
            for _, text, offsets in text_slices(batch.column(0)):
                text, _, _, begin, stop, _ = _bare_words(text, offsets)
                slips = np.flatnonzero(automaton.match(text, begin, stop) == SLIP)
                found = {text[begin[i]:stop[i]].tobytes().decode("utf-8", "replace") for i in slips}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    # At most as many as there are words one edit away from the terms.
    ordinary = sample.where("toxic = 0").select("text").mapInArrow(near, "word string").distinct().collect()
    return kept, sorted(r.word for r in ordinary)


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic model (the last one constant), both labels counting alike, by Newton's method."""
    if len(set(y.tolist())) < 2:
        return np.append(np.ones(x.shape[1]), -1.0)
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean()) / len(y)
    ridge = penalty * np.diag(np.append(np.ones(x.shape[1] - 1), 1e-3))
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (share * (p - y)) + ridge @ weights)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document, learned from ``labels`` (``doc_id``, ``toxic``).

    Only texts are scored: no other column enters, and an input column ``toxicity`` is replaced.
    Terms and weights are learned from at most ``sample_per_label`` documents of each label;
    rows without a label or a document are left out there.  A null text counts as empty.
    Without labels of both kinds the score only says whether nothing was found (below 0.5).
    """
    checkpoint_root(docs.sparkSession)
    sample = _sample(docs, labels, sample_per_label).checkpoint()
    terms, exceptions = learn_terms(sample)
    automaton = TermAutomaton(terms, exceptions)

    def measure(batches):
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(0)):
                found = features(automaton, text, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in found.T] + [batch.column(1).slice(first, len(found))], [*FEATURES, "toxic"])

    rows = sample.mapInArrow(measure, "terms double, slips double, strongest double, toxic int").toPandas()
    weights = fit(rows[FEATURES].to_numpy(), rows["toxic"].to_numpy())
    names = [c for c in docs.columns if c != "toxicity"]

    def judge(batches):
        for batch in batches:
            row = batch.column("row")
            for first, text, offsets in text_slices(row.field("text")):
                found = features(automaton, text, offsets)
                value = 1 / (1 + np.exp(-(found @ weights[:-1] + weights[-1])))
                yield pa.RecordBatch.from_arrays([row.slice(first, len(value)), pa.array(value)], ["row", "toxicity"])

    rows_in = docs.select(F.struct(*names).alias("row"))
    schema = StructType([rows_in.schema["row"]]).add("toxicity", "double")
    return rows_in.mapInArrow(judge, schema).select("row.*", "toxicity")


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Which of the folds a document belongs to, by its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold() != 0)
    return score(docs, labels).select(
        "doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
