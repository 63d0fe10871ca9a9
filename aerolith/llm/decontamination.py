"""Find benchmark questions in a corpus, also with other numbers, names or units.

Texts are brought to templates: numbers, names inside sentences, and units after
numbers become typed placeholders.  A capitalised word that begins a sentence may be a
name or not, so there are two templates of such texts, one for each reading.  Windows of template words are joined by hash
with those of the benchmark.  Where a window has placeholders, their values must
be used alike on both sides: where the question repeats a value, the document
repeats one too, and different values stay different.

Questions that are too short for a window, have too few words besides placeholders, or are
written without spaces are looked for word by word (or character by character) as a whole.
If they hold a number and some words, they are also looked for as one template, whose values
are compared over the whole question.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
MIN_LITERALS = 6
ANCHOR = 8       # first words of a whole question that are joined by hash, before the rest is compared
WHOLE_TEXT = 4   # questions with fewer words only match texts that hold nothing else: any text may hold these words
WHOLE_LITERALS = 3   # words besides placeholders that a whole question needs to match with other values
BROADCAST_WINDOWS = 500_000  # at 64 bytes each, 32 MB
# Units of measure that follow a number, in lower case.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "cl", "l",
         "s", "sec", "min", "h", "hr", "hours", "minutes", "seconds", "days", "weeks", "months", "years",
         "meters", "metres", "kilometers", "miles", "feet", "inches", "grams", "kilograms", "pounds", "liters", "litres",
         "dollars", "euros", "cents", "percent", "degrees", "mph"]
# Control characters but white space and the marks below, ASCII punctuation, and that of other scripts, as ranges.
PUNCTUATION = (r"\x00\x04-\x08\x0E-\x1F!-/:-@\[-`{-~\u0080-\u009F\u00A1-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF"
               r"\u00D7\u00F7\u2010-\u205E\u3001-\u3003\u3008-\u3011")
# Scripts without spaces between words, and the wide forms of punctuation that they use.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
WIDE = r"\uFF01-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65"
# Marks in front of words that are placeholders; like digits they sort before all letters.
_NAME, _UNIT, _FIRST = "\x01", "\x02", "\x03"


def marked_words(text: Column) -> Column:
    """Words in lower case without punctuation; names, units and capitalised first words carry a mark in front."""
    # Both patterns begin with the space itself: other characters are passed over at little cost.
    plain = F.regexp_replace(text, r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )", " " + _NAME)
    plain = F.regexp_replace(plain, rf"(\p{{Lu}})(?=\p{{Ll}})(?<=(?:^|[ \n\t\r\x0B\f\u00A0])[{PUNCTUATION}]{{0,3}}\p{{Lu}})", _FIRST + "$1")
    plain = F.regexp_replace(plain, rf" (?<=[0-9] )(?=(?:{'|'.join(UNITS)})\b)", " " + _UNIT)
    plain = F.regexp_replace(F.lower(plain), f"[{PUNCTUATION}]+", "")
    return F.filter(F.split(plain, r"[ \n\t\r\x0B\f\u00A0]"), lambda word: word != "")


def readings(words: Column) -> Column:
    """The marked words with capitalised first words as ordinary words, and, if there are any, also as names."""
    first = lambda word: word.startswith(_FIRST)
    return F.array_distinct(F.array(*(
        F.transform(words, lambda word: F.when(first(word), F.concat(F.lit(mark), F.substring(word, 2, 1 << 30))).otherwise(word))
        for mark in ("", _NAME))))


def template(word: Column) -> Column:
    """A marked word as it stands in a template: numbers, names and units lose their value."""
    return F.when(word >= ":", word).when(word >= "0", "0").otherwise(F.substring(word, 1, 1))


def template_windows(texts: DataFrame, words: str, size: int, exact: bool = False) -> DataFrame:
    """The ``hash`` of every window of ``size`` template words and its place ``at``, beside the other columns.

    Hashes of 1, 2, 4 ... words are built from pairs of neighbours, so the work for a word
    does not grow with the size of the window.  ``words`` is dropped: it would be copied for
    every window.  With ``exact``, words are taken as they are.
    """
    others = [c for c in texts.columns if c != words]
    step = texts.select(*others, F.transform(words, lambda w: F.xxhash64(w if exact else template(w))).alias("_hashes"))
    width = 1
    while width < size:
        by = min(width, size - width)
        count = F.greatest(F.size("_hashes") - by, F.lit(0))
        step = step.select(*others, F.zip_with(
            F.slice("_hashes", F.lit(1), count), F.slice("_hashes", F.lit(by + 1), count),
            lambda a, b: F.xxhash64(a, b)).alias("_hashes"))
        width += by
    # An outer explode: for an inner one Spark would compute the hashes once more, to look for empty arrays.
    return step.select(*others, F.posexplode_outer("_hashes").alias("at", "hash"))


def plain_words(text: Column) -> Column:
    """Words in lower case without punctuation; where a script has no spaces, every character is a word."""
    plain = F.regexp_replace(F.lower(text), f"[\\x01\\x02{PUNCTUATION}{WIDE}]+", "")
    return F.filter(F.split(F.regexp_replace(plain, UNSPACED, " $0 "), r"[ \n\t\r\x0B\f\u00A0\u3000]"), lambda word: word != "")


def _slot_use(words: Column) -> Column:
    """For each placeholder, which one of the window first had its value."""
    slots = F.filter(words, lambda word: word < ":")
    return F.transform(slots, lambda word: F.array_position(slots, word))


def whole_matches(texts: DataFrame, questions: DataFrame, other_values: bool = False) -> DataFrame | None:
    """``_key``, ``item_id`` and place ``at`` of the ``questions`` that ``texts`` hold as a whole, word by word.

    The first words of a question are joined by hash, then all its words are compared.  With
    ``other_values`` questions are templates: placeholders match any value that is used alike.
    """
    def forms(text: str) -> Column:
        return readings(marked_words(F.col(text))) if other_values else F.array(plain_words(F.col(text)))

    asked = questions.select("item_id", F.explode(forms("text")).alias("asked")).where("size(asked) > 0")
    if other_values:
        asked = (asked.where(F.exists("asked", lambda word: word.between("0", ":")))
                 .where(F.size(F.filter("asked", lambda word: word >= ":")) >= WHOLE_LITERALS))
    asked = asked.groupBy("asked").agg(F.min("item_id").alias("item_id"))
    width = F.least(F.size("asked"), F.lit(ANCHOR))
    found = None
    for size, short in sorted(tuple(r) for r in asked.select(width, F.size("asked") < WHOLE_TEXT).distinct().collect()):
        some = asked.where((width == size) & ((F.size("asked") < WHOLE_TEXT) == short))
        anchors = (template_windows(some.select("asked", "item_id", F.slice("asked", 1, size).alias("words")), "words", size,
                                    exact=not other_values).select("hash", "asked", "item_id"))
        words = texts.select("_key", F.posexplode(forms("text")).alias("reading", "words"))
        if short:
            words = words.where(F.size("words") == size)
        hits = (template_windows(words, "words", size, exact=not other_values).join(anchors.select("hash").distinct(), "hash")
                .groupBy("_key").agg(F.collect_set(F.struct("reading", "at", "hash")).alias("hits")))
        here = F.slice(F.get("forms", F.col("reading")), F.col("at") + 1, F.size("asked"))
        pairs = (texts.join(hits, "_key").select("_key", "hits", forms("text").alias("forms"))
                 .select("_key", "forms", F.explode("hits").alias("hit")).select("_key", "forms", "hit.*")
                 .join(anchors, "hash").select("_key", "item_id", "at", "asked", here.alias("here")))
        if other_values:
            same = ((F.transform("here", template) == F.transform("asked", template))
                    & (_slot_use(F.col("here")) == _slot_use(F.col("asked"))))
        else:
            same = F.col("here") == F.col("asked")
        matches = pairs.where(same).select("_key", "item_id", "at")
        found = matches if found is None else found.union(matches)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Documents that hold a benchmark question, as they are or with other values.

    Returns the columns of ``docs`` but for ``text``, ``item_id`` (the smallest of the matching
    items) and ``n_windows`` (matching windows), one row for each affected row.  Columns of
    ``docs`` with these names are replaced.  A window needs ``MIN_LITERALS`` words that are no
    placeholders; items without such a window match as a whole: with their own values, and if they
    hold a number and ``WHOLE_LITERALS`` words, also with others.  Items of fewer than
    ``WHOLE_TEXT`` words only match texts that hold nothing else.  Null or empty
    texts and items match nothing.
    """
    def cut(words: Column | str, at: Column) -> Column:
        return F.slice(words, at + 1, window)

    questions = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    read = questions.select("item_id", "text", F.explode(readings(marked_words(F.col("text")))).alias("words"))
    usable = (template_windows(read.withColumn("all", F.col("words")), "words", window)
              .where("hash is not null").select("item_id", "text", "hash", cut("all", F.col("at")).alias("words"))
              .where(F.size(F.filter("words", lambda word: word >= ":")) >= MIN_LITERALS))
    items = (usable.groupBy("hash", _slot_use(F.col("words")).alias("use")).agg(F.min("item_id").alias("item_id")))
    hashes = items.select("hash").distinct()
    if items.count() <= BROADCAST_WINDOWS:
        items, hashes = F.broadcast(items), F.broadcast(hashes)
    # A leak is a matter of the text alone, so equal texts are looked at once.
    key = F.md5(F.col(text).cast("binary")).alias("_key")
    texts = docs.select(key, F.col(text).alias("text"))
    read = texts.select("_key", F.posexplode(readings(marked_words(F.col("text")))).alias("reading", "words"))
    hits = (template_windows(read, "words", window)
            .join(hashes, "hash")
            .groupBy("_key").agg(F.collect_set(F.struct("reading", "at", "hash")).alias("hits")))
    leaks = (texts.join(hits, "_key").select("_key", "hits", readings(marked_words(F.col("text"))).alias("readings"))
             .select("_key", F.explode(F.transform("hits", lambda hit: F.struct(
                 hit["at"].alias("at"), hit["hash"].alias("hash"),
                 cut(F.get("readings", hit["reading"]), hit["at"]).alias("words")))).alias("hit"))
             .select("_key", "hit.*").withColumn("use", _slot_use(F.col("words")))
             .join(items, ["hash", "use"]).select("_key", "item_id", "at"))
    others = questions.join(usable.select("text").distinct(), "text", "left_anti")
    for whole in (whole_matches(texts, others), whole_matches(texts, others, other_values=True)):
        leaks = leaks if whole is None else leaks.union(whole)
    leaks = (leaks.groupBy("_key").agg(F.min("item_id").alias("item_id"), F.countDistinct("at").alias("n_windows")))
    names = [c for c in docs.columns if c not in (text, "item_id", "n_windows")]
    return docs.select(key, *names).join(leaks, "_key").select(*names, "item_id", "n_windows")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without those whose text holds a benchmark question."""
    key = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    leaks = find_leaks(docs.select(text, key.alias("key")), benchmark, text, **options).select("key").distinct()
    return docs.join(leaks, key == leaks["key"], "left_anti")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, with the question and the number of matching windows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
