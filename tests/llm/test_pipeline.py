"""The corpus stages on a small made-up corpus with odd rows."""

import random

import pyarrow as pa
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random.seed(12)
    root = str(tmp_path_factory.mktemp("corpus"))
    vocabulary = ["".join(random.choice("aeioubdklmnrst") for _ in range(random.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(random.choice(vocabulary) for _ in range(n))
    texts = {i: "\n".join(prose(30) for _ in range(4)) for i in range(40)}
    item, line = prose(20), prose(25)
    texts[40] = texts[3]
    texts[41] = prose(10) + " " + item
    texts[42] = texts[42 - 35] + "\n" + line
    texts[43] = prose(60) + "\n" + line
    texts |= {44: None, 45: "", 46: "too short"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(None, prose(50), "en", "web", 1), (5, texts[5], "en", "web", len(texts[5]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, line


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, corpus):
    root, texts, line = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, {}
    for name, step in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stage(step(spark, docs, root), "corpus")
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality rules"]) == set(texts) - {44, 45, 46}
    lines = left["line deduplication"]
    assert 40 not in lines and line in lines[42] and line not in lines[43] and texts[7].split("\n")[0] not in lines[42]
    assert {i: lines[i] for i in range(40)} == {i: texts[i] for i in range(40)}
    assert set(left["near duplicates"]) == set(lines)
    assert 41 not in left["decontamination"] and set(range(40)) <= set(left["decontamination"])


def test_empty_tables_pass_every_stage(spark, corpus):
    root = corpus[0]
    for _, step in corpus_pipeline.STAGES[:4]:
        assert step(spark, spark.read.parquet(f"{root}/documents.parquet").limit(0), root).count() == 0


def test_python_workers_of_every_stage_get_few_rows_at_once(spark, corpus, monkeypatch):
    sizes = lambda batches: (pa.record_batch([pa.array([b.num_rows])], names=["n"]) for b in batches)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, root: spark.range(0, 2000, 1, 1).mapInArrow(sizes, "n long"))])
    found = [r.n for r in corpus_pipeline.run(spark, corpus[0]).collect()]
    assert sum(found) == 2000 and max(found) <= 512
