import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words_of,
)
from tillworks.llm import queries
from tillworks.llm.lattice import Lattice
from tillworks.llm.lm_scoring import score_documents


def enumerate_segmentations(data: bytes, piece_ids: dict) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = (data[:end] for end in range(1, len(data) + 1))
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        if prefix in piece_ids
        for rest in enumerate_segmentations(data[len(prefix) :], piece_ids)
    ]


def assert_word_counts(actual: dict, texts: dict, is_training_doc) -> None:
    tokens = {doc_id: [*words_of(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in filter(is_training_doc, tokens) for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert actual.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        row = actual[doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        expected_base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected_base_score, rel=1e-10)


def test_forward_backward_matches_brute_force(vocabulary):
    lattice = Lattice(vocabulary)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(lattice.pieces)}
    probs = np.random.default_rng(1).dirichlet(np.ones(len(piece_ids)))
    words = ["a", "understand", "café", "🙂x", "aaaaaaa"]
    word_counts = np.array([1, 2, 3, 4, 5])
    marginals, expected = [], np.zeros(len(piece_ids))
    for word, count in zip(words, word_counts, strict=True):
        paths = enumerate_segmentations(f" {word}".encode(), piece_ids)
        marginals.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected, path, count * probs[path].prod() / marginals[-1])
    assert lattice.log_marginals(pa.array(words), np.log(probs)) == pytest.approx(
        np.log(marginals)
    )
    assert lattice.expected_counts(
        pa.array(words), word_counts, np.log(probs)
    ) == pytest.approx(expected)


def test_sample_word_counts_match_brute_force(spark, sample_data, sample_texts):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    actual = collect_by_id(queries.document_likelihood(spark, sample_data))
    assert_word_counts(actual, sample_texts, is_training_doc)
    assert all(
        row.held_out != is_training_doc(doc_id) and -math.inf < row.score < 0
        for doc_id, row in actual.items()
    )


def test_training_improves_in_domain_scores_without_held_out_leakage(
    spark, vocabulary, rng
):
    texts = [
        random_text(rng, 5000, "etaoin"),
        random_text(rng, 200, "etaoin"),
        random_text(rng, 200, "qxzjkv"),
    ]

    def compute_scores(texts, **options):
        rows_by_id = collect_by_id(
            score_documents(
                make_documents(spark, texts),
                vocabulary,
                F.col("doc_id") == 0,
                **options,
            )
        )
        return [rows_by_id[doc_id].score for doc_id in range(3)]

    trained_scores = compute_scores(texts)
    baseline_scores = compute_scores(texts, em_steps=0)
    assert (
        trained_scores[1] > baseline_scores[1]
        and trained_scores[2] < baseline_scores[2]
    )
    assert compute_scores([*texts, texts[2] * 9], frequent_words=20) == pytest.approx(
        trained_scores
    )


@pytest.mark.parametrize("trained_below", [0, 5, 99])
def test_handles_edge_case_rows(spark, vocabulary, rng, trained_below):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "X x </s> a", random_text(rng, 100_000)]))
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(make_documents(spark, texts))
    )
    actual = collect_by_id(
        score_documents(
            docs, vocabulary, F.col("doc_id") < trained_below, frequent_words=3
        )
    )
    assert_word_counts(actual, texts, lambda doc_id: doc_id < trained_below)
    assert (
        actual[0].score
        == actual[1].score
        == actual[2].score
        > actual[3].score
        > actual[7].score
        > -math.inf
    )


def test_handles_empty_corpus(spark, vocabulary):
    assert (
        score_documents(make_documents(spark, []), vocabulary, F.lit(True)).collect()
        == []
    )
