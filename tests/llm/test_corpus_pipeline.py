"""The stages from raw documents to token ids, run over small made-up tables with odd rows. Personal data is invented."""

import random

import pytest

import corpus_pipeline
from silverline.llm import piece_encoding

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def run(spark, tmp_path):
    def run(rows, schema, labels=((0, 1, 0),)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))
    return run


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_all_stages_on_odd_rows_and_clashing_columns(spark, run):
    text = prose(1)
    rows = [(0, text, "en", "a"), (1, text + " end", "en", "a"), (2, prose(2) + " write to jo@ex.org now", "de", "b"), (2, prose(2) + " write to jo@ex.org now", "de", "b"),
            (3, None, "en", "a"), (4, "", "en", "a"), (5, "too short", None, None), (6, "again and again " * 60, "en", "a"),
            (None, prose(3), None, None), (None, None, None, None), (7, prose(7, 60_000), "fr", None)]
    found = run([(*r, "mine", 9, "x") for r in rows], SCHEMA + ", ids string, part int, n string")
    assert found.columns == ["doc_id", "lang", "source", "doc_ids", "doc_part", "n", "part", "ids"]
    texts = {}
    for r in piece_encoding.decode(found, piece_encoding.read_model()).orderBy("doc_id", "part").dropDuplicates(["doc_id", "part"]).orderBy("doc_id", "part").collect():
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
        assert (r.doc_ids, r.doc_part, r.n) == ("mine", 9, "x")
    assert texts == {0: text, 2: prose(2) + " write to <EMAIL> now", None: prose(3), 7: prose(7, 60_000)}
    assert found.where("doc_id = 2 AND part = 0").count() >= 2


def test_length_column_follows_the_text(spark):
    docs = spark.createDataFrame([(1, prose(4) + " jo@example.org", "en", "a", 5)], SCHEMA + ", n_chars int")
    row = corpus_pipeline.personal_data_stage(spark, docs, "").first()
    assert row.n_chars == len(row.text) == len(prose(4) + " <EMAIL>")
    assert docs.columns == list(row.asDict())


def test_empty_table(run):
    assert run([], SCHEMA, []).count() == 0
