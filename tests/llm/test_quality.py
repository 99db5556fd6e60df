import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tillworks.llm import queries
from tillworks.llm.quality import score_quality, train_classifier, url_host, url_section
from tillworks.sources.files import read_dataset
from tillworks.sources.literals import literal_table

# Synthetic texts: spam, and an ambiguous text with equal numbers of positive and negative labels.
SPAM = "BUY!! " * 40
DOUBTFUL = "Item 12, item 13, item 14."


def make_labels(spark, rows):
    return literal_table(spark, list(rows), "doc_id long, quality int")


@pytest.fixture
def classifier(spark, rng):
    examples = [(random_text(rng, 40), 1) for _ in range(40)] + [
        (SPAM, 0),
        (DOUBTFUL, 0),
        (DOUBTFUL, 1),
    ] * 40
    labels = [
        *enumerate(label for _, label in examples),
        (0, None),
        (None, 1),
        (0, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(
            make_documents(spark, [text for text, _ in examples])
        )
    )
    return train_classifier(docs, make_labels(spark, labels))


def score_pages(spark, classifier, pages):
    docs = literal_table(
        spark,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id long, url string, text string",
    )
    return collect_by_id(
        score_quality(docs, classifier, url_host("url"), url_section("url"))
    )


def test_predicts_held_out_labels(spark, sample_data):
    labels = read_dataset(spark, sample_data, "labels")
    held_out = (
        queries.document_quality(spark, sample_data)
        .where("held_out")
        .join(labels, "doc_id")
    )
    y_true, y_pred = np.array(held_out.select("quality", "kept").collect(), bool).T
    assert y_pred[y_true].mean() > 0.97 and y_pred[~y_true].mean() < 0.15


def test_scores_all_sample_pages_and_keeps_most(spark, sample_data):
    pages = queries.page_quality(spark, sample_data).collect()
    assert (
        len({row.page_id for row in pages})
        == len(pages)
        == read_dataset(spark, sample_data, "pages").count()
    )
    assert 0.7 < np.mean([row.kept for row in pages]) < 1


def test_site_priors_rank_ambiguous_pages_with_shrinkage_for_sparse_sites(
    spark, classifier, rng
):
    def make_section(url, n_good, n_spam):
        return [
            (f"https://{url}/page", text)
            for text in [random_text(rng, 40) for _ in range(n_good)] + [SPAM] * n_spam
        ]

    probe_urls = [
        "www.fine.example/a",
        "sparse.example/a",
        "m.junk.example/a",
        "junk.example/new",
        "mixed.example/a",
    ]
    probe_urls += ["mixed.example/b", "not a url"]
    pages = [(f"https://{url}/page", DOUBTFUL) for url in probe_urls]
    for section in "abcd":
        pages += make_section(f"fine.example/{section}", 36, 4) + make_section(
            f"junk.example/{section}", 4, 36
        )
    pages += (
        make_section("sparse.example/a", 1, 0)
        + make_section("mixed.example/a", 32, 8)
        + make_section("mixed.example/b", 8, 32)
    )

    rows = score_pages(spark, classifier, pages)
    good_host, sparse_host, spam_host, new_path, good_path, spam_path, invalid_url = (
        rows[doc_id].score for doc_id in range(len(probe_urls))
    )
    assert (
        spam_host < new_path < invalid_url < sparse_host < good_host
        and spam_path < invalid_url < good_path
    )
    assert rows[6].path_prior == pytest.approx(
        np.mean([row.text_score for row in rows.values()])
    )
    assert all(
        (rows[doc_id].score > 0.5) == (text != SPAM)
        for doc_id, (_, text) in enumerate(pages)
        if text != DOUBTFUL
    )


def test_priors_shrink_to_corpus_mean_when_site_differences_are_noise(
    spark, classifier, rng
):
    pages = [
        (
            f"http://site{rng.randrange(30)}.example/{rng.randrange(3)}/x",
            rng.choice([SPAM, random_text(rng, 40)]),
        )
        for _ in range(2000)
    ]
    assert (
        np.std(
            [row.path_prior for row in score_pages(spark, classifier, pages).values()]
        )
        < 0.03
    )


def test_handles_edge_case_rows(spark, classifier, rng):
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(
            make_documents(spark, [*EDGE_CASE_TEXTS, random_text(rng, 200_000)])
        )
    )
    null_col = F.lit(None).cast("string")
    for host, path in [
        ("host", "path"),
        ("host", null_col),
        (null_col, null_col),
        ("doc_id", "doc_id"),
    ]:
        rows = score_quality(docs, classifier, host, path).collect()
        assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
        assert all(row.score < 0.5 for row in rows if row.doc_id in (0, 1, 2))
    assert score_quality(docs.limit(0), classifier, "host", "path").collect() == []


def test_score_is_neutral_without_training_labels(spark):
    docs = make_documents(spark, ["some text"])
    assert (
        score_quality(
            docs, train_classifier(docs, make_labels(spark, [])), "doc_id", "doc_id"
        )
        .first()
        .score
        == 0.5
    )
