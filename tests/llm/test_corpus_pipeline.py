"""All stages together: clean documents stay, each kind of unwanted one goes."""

import random

import corpus_pipeline
from tests.helpers import data_dir


def test_stages_in_turn(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.schema.names == docs.schema.names
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0.5 * sizes[0] < sizes[-1] < sizes[0]


def test_run(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert pieces.where("sequence_id is null").count() == 0 < pieces.count()


def test_each_stage_on_odd_rows(spark, tmp_path):
    """Made-up documents with column names that the stages use themselves: the right rows stay, all else is unchanged."""
    dice = random.Random(4)

    def words(count):
        return " ".join("".join(dice.choice("abcdefghij") for _ in range(6)) for _ in range(count))

    passage, question = words(30), words(25)
    texts = {1: words(80), 2: words(40) + " " + passage, 3: passage + " " + words(40), 4: passage, 5: words(30) + " " + question,
             6: "again and again " * 30, 7: None, 8: "", 9: words(3)}
    texts[10] = texts[1] + " end"
    rows = [(i, t, "k", [1], "b", len(t or "")) for i, t in texts.items()] + [(None, words(50), "k", None, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, removed array<int>, before string, n_chars int")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {name: {r.doc_id for r in stage(spark, docs, str(tmp_path)).collect()} for name, stage in corpus_pipeline.STAGES[:-1]}
    everyone = {None, *texts}
    assert ids["quality rules"] == everyone - {6, 7, 8, 9}
    assert ids["near duplicates"] == everyone - {8, 10}  # null and empty texts are one group
    assert ids["repeated text"] == everyone - {4}
    assert ids["benchmark leaks"] == everyone - {5}
    left = {r.doc_id: r for r in corpus_pipeline.repeated_text(spark, docs, str(tmp_path)).collect()}
    assert left[10].text == " end"[-4:] and left[10].n_chars == 4 and left[3].text == texts[3][len(passage):]
    assert (left[7].text, left[1].text) == (None, texts[1])
    assert {(r.kept, r.before) for r in left.values()} == {("k", "b")} and left[2].removed == [1]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
