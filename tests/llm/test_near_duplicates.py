from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words_of,
)
from tests.support import assert_matches_sql
from tillworks.llm import frames, queries, queries_sql
from tillworks.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillworks.llm.shingles import TensoredMinHash, shingle_sets


def brute_force_clusters(texts: list, threshold: str) -> dict:
    doc_shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(doc_shingles), 2):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return {
        doc_id: (doc_id, len(doc_shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    }


def test_sample_clusters_match_sql(spark, sample_data):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_data),
        queries_sql.NEAR_DUPLICATE_CLASSES,
        sample_data,
    )


@pytest.mark.parametrize("tile_bytes", [4_000_000, 30_000])
def test_variants_chains_and_boilerplate_match_brute_force_across_tile_sizes(
    spark, rng, monkeypatch, tile_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    base_text = random_text(rng, 150)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(60)
    ]
    texts = [
        *variants,
        *(apply_random_edits(rng, text, 1) for text in variants[:30]),
        *edit_chain,
        *variants[:9],
    ]
    texts += [f"{base_text} {random_text(rng, 50)}" for _ in range(30)]
    rng.shuffle(texts)
    actual = collect_by_id(
        cluster_near_duplicates(
            make_documents(spark, texts), 0.85, tile_bytes=tile_bytes
        )
    )
    assert actual == brute_force_clusters(texts, "0.85")


def test_similarity_threshold_is_inclusive(spark, rng):
    words_a = random_text(rng, 104).split()
    words_b = random_text(rng, 104).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    actual = collect_by_id(cluster_near_duplicates(make_documents(spark, texts), 0.85))
    assert [actual[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_half_key_collision_rate_matches_theory(rng):
    minhash = TensoredMinHash.for_threshold(0.8, 1e-5)
    full_texts = [random_text(rng, 104) for _ in range(400)]
    prefixes = [" ".join(text.split()[:84]) for text in full_texts]
    sketches = (
        minhash.sketch(shingle_sets(pa.array(texts), 5))
        for texts in (full_texts, prefixes)
    )
    full_text_keys, prefix_keys = (
        np.array(half_keys.to_pylist()) for _, _, half_keys in sketches
    )
    assert (full_text_keys == prefix_keys).mean() == pytest.approx(0.8**4, abs=0.015)
    assert (full_text_keys == prefix_keys).reshape(400, 2, -1).any(axis=2).all()


def test_handles_edge_case_rows(spark, rng):
    long_text = random_text(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "words two",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(make_documents(spark, texts))
    )
    expected = brute_force_clusters(texts, "0.8")
    assert collect_by_id(cluster_near_duplicates(docs)) == expected
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns and collect_by_id(
        deduped_docs
    ).keys() == {row[0] for row in expected.values() if row[3]}


def test_handles_empty_corpus(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
