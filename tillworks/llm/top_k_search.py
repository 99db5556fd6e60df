"""Exact top-k inner-product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates are sorted into one list per dimension. Scanning the lists from the top gives lower and upper bounds on
each score, and a query stops once no candidate outside its top k has an upper bound that reaches the k-th lower bound.
Spark pairs bounded-size query blocks with bounded-size candidate blocks and merges the per-block top-k results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.frames import materialize_and_cleanup
from tillworks.llm.ragged import concat_ranges
from tillworks.operators.skew import task_count

_QUERY_BATCH_SIZE = 64
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x) and return materialized (vec_id, vector) rows.

    Rows with a null id, a null vector, or a null, NaN or infinite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return materialize_and_cleanup(
        embeddings.where(F.col("vec_id").isNotNull() & is_finite).select(
            "vec_id", vector.alias("vector")
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 1024,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` candidates per query, ranked by inner product, as (query_id, rank, vec_id, score) rows.

    Both inputs are (vec_id, vector) rows from `quantize`. A query never matches its own id, and ties go to the
    smaller id. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. A task holds one query block and one candidate block at a time.
    """
    num_query_blocks = max(1, math.ceil(queries.count() / query_block))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))
    block_dfs = _replicate_to_block_grid(
        queries, "row", num_query_blocks, "column", num_candidate_blocks
    ), _replicate_to_block_grid(
        candidates, "column", num_candidate_blocks, "row", num_query_blocks
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table.sort_by("vec_id"), k)

    block_top_k = (
        block_dfs[0]
        .groupBy("row", "column")
        .cogroup(block_dfs[1].groupBy("row", "column"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _replicate_to_block_grid(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate vectors by id, hash each into a block, and replicate it for every block of the other side."""
    return (
        vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        .repartition(task_count(vectors.sparkSession), "row", "column")
    )


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query. `candidate_table` must be sorted by id."""
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    queries, candidates = _to_matrices(
        query_table["vector"].combine_chunks(),
        candidate_table["vector"].combine_chunks(),
    )
    candidate_mask, _ = prune_candidates(
        queries, candidates, query_ids[:, None] != candidate_ids, k
    )

    results = [np.empty((3, 0), np.int64)]
    for batch, candidate_idx in _iter_query_batches(
        np.arange(len(queries)), candidate_mask
    ):
        scores = np.where(
            candidate_mask[batch][:, candidate_idx],
            queries[batch] @ candidates[candidate_idx].T,
            -math.inf,
        )
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        row, rank = np.nonzero(np.take_along_axis(scores, top_idx, axis=1) > -math.inf)
        column = top_idx[row, rank]
        top_scores = scores[row, column].clip(_LONG.min, _LONG.max).astype(np.int64)
        results.append(
            np.stack(
                [
                    query_ids[batch[row]],
                    candidate_ids[candidate_idx[column]],
                    top_scores,
                ]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Prune candidates that cannot reach the top `k`, and return the updated mask and the scan depth.

    `candidate_mask` has shape (queries, candidates) and is modified in place. A query scans a dimension's list in
    descending order if its own component is positive, and ascending if negative. An unread entry is bounded by the
    list's next and last entries. More than `k` candidates remain only if there is a tie at rank `k`.
    """
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    order = np.argsort(-candidates, axis=0)
    values = np.take_along_axis(candidates, order, axis=0)
    order = np.hstack([order, order[::-1]])
    values = np.hstack([values, -values[::-1]])
    list_idx = np.arange(order.shape[1])
    num_candidates = len(candidates)
    min_values = np.repeat(values[-1:], num_candidates, axis=0)
    seen = np.zeros(order.shape, bool)

    depth = 0
    while depth < num_candidates and len(
        active_queries := np.flatnonzero(np.count_nonzero(candidate_mask, axis=1) > k)
    ):
        # The step size grows early in the scan and shrinks near the end of the lists, where bounds tighten fastest.
        step = min(
            max(num_candidates // 64, 7 * depth, 1), (num_candidates - depth + 1) // 2
        )
        chunk = slice(depth, depth + step)
        depth = depth + step
        min_values[order[chunk], list_idx], seen[order[chunk], list_idx] = (
            values[chunk],
            True,
        )
        max_values = np.where(seen, min_values, values[min(depth, num_candidates - 1)])
        for batch, candidate_idx in _iter_query_batches(active_queries, candidate_mask):
            batch_mask = candidate_mask[batch]
            lower_bounds = np.where(
                batch_mask[:, candidate_idx],
                weights[batch] @ min_values[candidate_idx].T,
                -math.inf,
            )
            threshold = np.partition(lower_bounds, -k, axis=1)[:, [-k]]
            batch_mask[:, candidate_idx] &= (
                weights[batch] @ max_values[candidate_idx].T >= threshold
            )
            candidate_mask[batch] = batch_mask
    return candidate_mask, depth


def _iter_query_batches(
    query_idx: np.ndarray, candidate_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch of query indices with the indices of the candidates remaining for any query in it."""
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch = query_idx[start : start + _QUERY_BATCH_SIZE]
        yield batch, np.flatnonzero(candidate_mask[batch].any(axis=0))


def _to_matrices(*arrays: pa.Array) -> list[np.ndarray]:
    """Return zero-padded matrices of equal width, in the fastest dtype that keeps every score and bound exact."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(int(row_lengths.max(initial=0)) for row_lengths in lengths)
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths, strict=True):
        matrix[
            np.repeat(np.arange(len(array)), row_lengths), concat_ranges(0, row_lengths)
        ] = array.flatten().to_numpy()
    max_abs_score = width * math.prod(
        max(int(m.max(initial=1)), -int(m.min(initial=0))) for m in matrices
    )
    dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
