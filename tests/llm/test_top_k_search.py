import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, row_multiset, get_physical_plan
from tillworks.llm import queries, queries_sql
from tillworks.llm.top_k_search import prune_candidates, quantize, top_k
from tillworks.sources.literals import literal_table


def make_embeddings(spark, rows):
    return literal_table(spark, list(rows), "vec_id long, embedding array<double>")


def brute_force_top_k(vectors: dict, k: int) -> Counter:
    neighbors = Counter()
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(
                math.floor(256 * x) * math.floor(256 * y) for x, y in zip(query, vector)
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbors.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )
    return neighbors


def test_sample_search_matches_sql(spark, sample_data):
    neighbors_df = queries.nearest_vectors(spark, sample_data)
    assert_matches_sql(neighbors_df, queries_sql.NEAREST_VECTORS, sample_data)
    assert "Broadcast" not in get_physical_plan(
        neighbors_df
    ) and "Cartesian" not in get_physical_plan(neighbors_df)


@pytest.mark.parametrize("magnitude", [0.01, 1, 1e3, 4e6])
def test_multiple_blocks_with_ties_duplicates_and_mixed_dimensions(
    spark, rng, magnitude
):
    vectors = {
        vec_id: [rng.uniform(-magnitude, magnitude) for _ in range(rng.randint(0, 4))]
        for vec_id in range(-5, 90)
    }
    vectors |= {vec_id: [magnitude] * 4 for vec_id in range(100, 145)}
    quantized_df = quantize(make_embeddings(spark, vectors.items()))
    assert row_multiset(
        top_k(quantized_df, quantized_df, 5, query_block=80, candidate_block=30)
    ) == brute_force_top_k(vectors, 5)


def test_pruning_stops_early_once_top_k_is_determined():
    candidates = np.arange(1000.0)[:, None] * [1, -1]
    candidate_mask, scan_depth = prune_candidates(
        np.array([[2.0, -1.0]]), candidates, np.ones((1, 1000), bool), 3
    )
    assert (
        np.flatnonzero(candidate_mask).tolist() == [997, 998, 999] and scan_depth < 20
    )


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    valid_vectors = {1: [1.0, -0.3], 2: [0.0, 0.0], 3: []}
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_vectors.items(), *valid_vectors.items(), *invalid_rows]
    ).withColumn("vector", F.lit("extra"))
    quantized_df = quantize(embeddings_df)
    assert row_multiset(
        top_k(quantized_df, quantized_df, 5, query_block=1, candidate_block=1)
    ) == brute_force_top_k(valid_vectors, 5)
    assert (
        top_k(quantized_df.limit(0), quantized_df, 5).collect()
        == top_k(quantized_df, quantized_df.limit(0), 5).collect()
        == []
    )


def test_overflowing_scores_are_clamped_to_int64_max(spark):
    quantized_df = quantize(make_embeddings(spark, [(1, [1e30]), (2, [1e30])]))
    assert {row.score for row in top_k(quantized_df, quantized_df, 1).collect()} == {
        2**63 - 1
    }
