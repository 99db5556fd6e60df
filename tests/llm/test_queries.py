"""End-to-end tests of the built-in jobs on edge-case documents and on an empty dataset. All texts are synthetic."""

import hashlib
import math
import random
from functools import partial

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tillworks.llm import queries
from tillworks.session import run_concurrently
from tillworks.sources.literals import literal_table

ITEM = random_text(random.Random(3), 30)
ONE_LETTER = "a" * 100_000
ONE_WORD = "ab " * 40_000
ONE_ITEM = f"{ITEM}\n" * 2_000
TEXTS = dict(enumerate([ONE_LETTER, ONE_WORD, ONE_ITEM, *EDGE_CASE_TEXTS], -2)) | {
    2**63 - 1: ONE_WORD
}
CONTAMINATED_DOC_ID = 0


def write_data_folder(spark, data_dir, texts: dict, benchmark_items: list) -> str:
    docs = [
        (
            doc_id,
            text,
            "en" if doc_id % 3 else None,
            "web" if doc_id % 2 else None,
            None,
        )
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, [0, 1, None][doc_id % 3], [1, None, 0][doc_id % 3]) for doc_id in texts
    ]
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (list(enumerate(benchmark_items)), "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        df = literal_table(spark, rows, schema)
        (df if name == "benchmark" else with_conflicting_columns(df)).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a runner that checks a job yields one row per document on both datasets and returns the edge-case rows."""
    datasets = (TEXTS, [ITEM, None]), ({}, [])
    data_dirs = [
        write_data_folder(spark, tmp_path_factory.mktemp("corpus"), *dataset)
        for dataset in datasets
    ]

    def collect_job_output(job, data_dir):
        result_df = job(spark, data_dir)
        return result_df.dtypes, collect_by_id(result_df)

    def run_on_both_datasets(job):
        (dtypes, rows), empty_output = run_concurrently(
            spark,
            *(partial(collect_job_output, job, data_dir) for data_dir in data_dirs),
        )
        assert empty_output == (dtypes, {}) and rows.keys() == TEXTS.keys()
        return rows

    return run_on_both_datasets


@pytest.mark.parametrize(
    "job",
    [queries.document_quality, queries.document_toxicity],
    ids=lambda job: job.__name__,
)
def test_every_score_is_a_probability(run, job):
    assert all(0 <= row.score <= 1 for row in run(job).values())


def test_language_is_undetermined_only_for_texts_without_letters(run):
    for doc_id, row in run(queries.document_languages).items():
        assert row.lang_pred == (
            "en" if any(map(str.isalpha, TEXTS[doc_id] or "")) else "und"
        )
        assert 0 <= row.score <= 1


def test_contamination_counts_repeated_benchmark_item_once(run):
    flagged = [
        row for row in run(queries.benchmark_contamination).values() if row.contaminated
    ]
    assert flagged == [(CONTAMINATED_DOC_ID, True, 1, 0, 1.0)]


def test_near_duplicates_drops_only_the_copy_with_the_largest_id(run):
    dropped = [
        (row.doc_id, row.component_id)
        for row in run(queries.near_duplicates).values()
        if not row.kept
    ]
    assert dropped == [(2**63 - 1, -1)]


def test_span_dedup_keeps_first_period_of_periodic_text(run):
    rows = run(queries.repeated_passages)
    for doc_id, expected_text in {
        -2: "a",
        -1: "ab ",
        CONTAMINATED_DOC_ID: f"{ITEM}\n",
        2**63 - 1: "",
    }.items():
        size = len(TEXTS[doc_id])
        assert rows[doc_id] == (
            doc_id,
            size,
            size - len(expected_text),
            1,
            hashlib.sha256(expected_text.encode()).hexdigest(),
        )


def test_only_empty_texts_have_no_tokens(run):
    for doc_id, row in run(queries.token_counts).items():
        assert row.n_bytes == len((TEXTS[doc_id] or "").encode())
        assert (row.n_tokens > 0, row.over_limit) == (
            row.n_bytes > 0,
            row.n_bytes >= 100_000,
        )


def test_every_text_has_a_finite_likelihood(run):
    for doc_id, row in run(queries.document_likelihood).items():
        assert row.n_tokens == len(words_of(TEXTS[doc_id])) + 1
        assert -math.inf < row.score < 0 and -math.inf < row.base_score < 0


def test_source_mix_is_within_one_document_of_each_target(run):
    rows = run(queries.source_mix).values()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for parity in (0, 1):
        source_rows = [row for row in rows if row.doc_id % 2 == parity]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
