"""The stages from documents to token ids, on rows made up for the test."""

import pytest

import corpus_pipeline
from llm.test_texts import prose

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, _values string, kept_id string, n_words int"
SECRET = "x9Kq27LmPz81RtVb64WcYd35"


@pytest.fixture
def tables(spark, tmp_path):
    item = prose(20, 8)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    base = prose(120, 1)
    texts = {0: base, 1: base, 2: base + " end", 3: prose(120, 2), 4: f"{prose(60, 3)} {item} {prose(60, 4)}", 5: None, 6: "", 7: "too short",
             8: f'{prose(80, 5)} api_key = "{SECRET}" {prose(40, 6)}', None: prose(90, 7)}
    rows = [(i, t, None if i == 3 else "web", len(t or ""), "mine", None, "id", 5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA), str(tmp_path)


def test_each_stage_keeps_clean_documents_and_their_columns(spark, tables):
    docs, folder = tables
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        left[name] = sorted((r["doc_id"] for r in docs.collect()), key=str)
    assert left == {"quality rules": [0, 1, 2, 3, 3, 4, 8, None], "near copies": [0, 3, 4, 8, None],
                    "benchmark decontamination": [0, 3, 8, None], "secret scan": [0, 3, 8, None]}
    rows = docs.collect()
    assert {(r["kept"], r["_values"], r["kept_id"], r["n_words"]) for r in rows} == {("mine", None, "id", 5)}
    assert all(len(r["text"]) == r["n_chars"] and SECRET not in r["text"] for r in rows)
    tokens = corpus_pipeline.token_ids(spark, docs, folder)
    assert sum(r["n_tokens"] * 4 == len(r["ids"]) > 0 for r in tokens.collect()) == 4


def test_stages_take_empty_tables_and_texts(spark, tables):
    docs, folder = tables
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept = {r["doc_id"] for r in stage(spark, docs.where("doc_id in (5, 6)"), folder).collect()}
        assert kept == (set() if name == "quality rules" else {5, 6})
