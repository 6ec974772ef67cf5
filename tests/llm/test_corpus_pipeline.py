"""The stages after one another on a small odd table."""

import random
import tempfile

import corpus_pipeline
from tests.llm.helpers import invented

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id string, copies int, size string"


def test_stages_together_on_odd_rows(spark):
    rng = random.Random(6)
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    text = lambda: "\n".join(" ".join(invented(rng, 12, 5000)) for _ in range(8))
    shared, twin = text(), text()
    rows = [(i, text(), "en", rng.choice(["a", "b", None])) for i in range(40)]
    rows += [(None, text(), "en", "a"), (None, text(), None, None), (7, text(), "en", "a"), (7, twin, "en", "b"), (7, twin, "en", "b"),
             (50, None, "en", "a"), (51, "", "en", "a"), (52, f"{text()}\n{shared}", "en", "a"), (53, f"{text()}\n{shared}\n{text()}", "en", "b")]
    spark.createDataFrame([(*r, 1, "kept", 5, "as is") for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        assert all((r._id, r.copies, r.size) == ("kept", 5, "as is") for r in docs.collect())
        texts.append([r.text for r in docs.collect()])
    good, lines, apart, mix = texts
    assert sorted(good) == sorted(t for _, t, *_ in rows if t)
    assert len(lines) == len(good) and sum(shared in t for t in lines) == 1
    assert len(apart) == len(set(apart)) == len(set(lines))
    assert set(mix) <= set(apart) and max(map(mix.count, mix)) <= 3
    tokens = corpus_pipeline.encode(spark, docs, folder)
    assert tokens.count() == len(mix) and all(r.ids for r in tokens.collect())


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
