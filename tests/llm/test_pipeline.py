"""Test the pipeline end to end on a corpus with one test case per stage."""

import random

import pytest

import corpus_pipeline
from pactline.sources.scratch import materialize
from tests.llm.support import random_text, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(spark, [(1, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    rng = random.Random(0)
    clean_texts = [random_text(200, rng) + "\n\nend" for _ in range(30)]
    passage = random_text(60, rng)
    texts = {
        **dict(enumerate(clean_texts)),
        40: "You stupid idiot, you loser.",
        41: clean_texts[0],
        42: clean_texts[1] + " indeed",
        43: f"{random_text(100, rng)}\n{passage}",
        44: passage,
        45: None,
        46: "",
        47: random_text(50_000, rng),
        None: "no id",
    }
    rows = [
        (n, t, None, "b" if n == 47 else None, len(t or "")) for n, t in texts.items()
    ]
    docs = with_clashing_columns(table(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA))
    docs = docs.withColumn("n_removed", docs.lang)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    non_toxic, deduplicated, cleaned, mixed, pieces = results

    assert {row.doc_id for row in non_toxic} == {*texts} - {40}
    assert len(deduplicated) == len(texts) - 3
    assert {row.doc_id for row in deduplicated} == {*texts} - {40, 41, 42}
    expected = {n: t for n, t in texts.items() if n not in (40, 41, 42, 44)}
    assert {row.doc_id: row.text for row in cleaned} == {
        **expected,
        43: texts[43].split("\n")[0],
    }
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    assert sum(row.doc_id == 0 for row in mixed) == 3
    assert sum(piece.piece == 0 for piece in pieces) == len(mixed)


def test_empty_input_returns_no_rows(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
