import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tillworks.llm.frames import materialize_and_cleanup
from tillworks.sources.literals import literal_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "etaoinsr"


def write_data_folder(spark, data_dir, docs, benchmark_items) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = literal_table(
        spark, list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, rng, tmp_path):
    clean_texts = [random_text(rng, 200, LETTERS) for _ in range(12)]
    unique_text = random_text(rng, 90, LETTERS)
    benchmark_item = random_text(rng, 30, LETTERS)
    dirty_texts = [
        "1234 5678",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
    ]
    dirty_texts += [
        f"{unique_text}\n{clean_texts[2][:400]}",
        f"{benchmark_item} {random_text(rng, 99, LETTERS)}",
    ]
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    docs = literal_table(spark, rows, SCHEMA)
    data_dir = write_data_folder(spark, tmp_path, docs, [benchmark_item])

    expected = dict(enumerate(clean_texts + dirty_texts))
    stage_changes = [
        {12: None},
        {13: None, 14: None},
        {15: f"{unique_text}\n"},
        {16: None},
    ]
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        stage_input = docs
        docs = materialize_and_cleanup(stage(spark, docs, data_dir))
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert docs.dtypes == stage_input.dtypes
        actual = sorted(docs.select("doc_id", "text", "n_chars").collect())
        assert actual == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]

    mix = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.text == expected[row.doc_id] for row in mix)
    budget = 1.5 * sum(len(text.split()) for text in expected.values())
    assert budget - 200 < sum(len(row.text.split()) for row in mix) <= budget


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (doc_id, text, "en" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(literal_table(spark, rows, SCHEMA))
    )
    result = stage(spark, docs, write_data_folder(spark, tmp_path, docs, [None]))
    assert sorted(result.columns) == sorted(docs.columns)
    assert {row.score for row in result.collect()} == {"extra"}


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, literal_table(spark, [], SCHEMA), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
