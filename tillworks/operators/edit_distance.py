"""An exact string similarity join on Levenshtein distance.

If a text is split into k + 1 pieces, k edits leave at least one piece intact, shifted by the insertions and
deletions before it. Each left text therefore gets one signature per piece, each right text gets one per piece
alignment, and texts with equal signatures are compared. With that piece removed the two texts are still at most
k edits apart, so a high-frequency signature is refined in the same way, using a piece of the remaining text.
"""

from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import (
    fan_out_join,
    join_aggregate,
    count_rows_per_key,
    task_count,
)
from tillworks.sources.warehouse import checkpoint, materialize

# (change in text length, index of the intact piece, shift of that piece)
_Alignment = tuple[int, int, int]
_JOIN_KEYS = ["signature", "scope"]


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    max_depth: int = 3,
    small_scope: int = 300,
) -> DataFrame:
    """Return (scope, left_text, right_text, edits) for all same-scope pairs within `max_edits` code point edits.

    Both sides have the columns scope and text. A signature initially covers only the scope. If at most
    `small_scope` rows on each side share it, they are compared pairwise, which is cheaper than refining it.
    The remaining signatures are refined one piece at a time, up to `max_depth` pieces.
    """
    pieces = max_edits + 1
    right_alignments = _enumerate_alignments(pieces, max_edits)
    left_alignments = {(0, piece, 0) for _, piece, _ in right_alignments}
    left, right = _init_signatures(left), _init_signatures(right)
    cold_left = left.limit(0)
    cold_right = right.limit(0)
    candidates = []
    for depth in range(max_depth):
        counts = count_rows_per_key(left, right, ["signature"])
        hot_keys = materialize(
            counts.where(F.greatest("left_rows", "right_rows") > small_scope).select(
                "signature"
            )
        )
        cold_left = cold_left.unionByName(
            join_aggregate(left, hot_keys, ["signature"], "anti")
        )
        cold_right = cold_right.unionByName(
            join_aggregate(right, hot_keys, ["signature"], "anti")
        )
        if hot_keys.isEmpty():
            break
        left, right = (
            join_aggregate(side, hot_keys, ["signature"], "semi")
            for side in (left, right)
        )
        if depth == 0:
            # Deduplicate first, since refining signatures cannot separate identical texts.
            left, right = left.distinct(), right.distinct()
        left, right = _signed(left, left_alignments, pieces), _signed(
            right, right_alignments, pieces
        )
    else:
        # Only fully refined signatures can still be hot keys.
        candidates.append(fan_out_join(*_select_join_columns(left, right), _JOIN_KEYS))
    cold_left, cold_right = _select_join_columns(cold_left, cold_right)
    candidates.append(cold_left.join(cold_right, _JOIN_KEYS))
    distance = F.levenshtein("left_text", "right_text", max_edits).alias("edits")
    scored = reduce(DataFrame.union, candidates).select(
        "scope", "left_text", "right_text", distance
    )
    return scored.where("edits >= 0").distinct()


def _enumerate_alignments(pieces: int, max_edits: int) -> set[_Alignment]:
    """Return the alignment of the piece farthest from any edit, for every possible placement of the edits."""
    alignments = set()
    for edits in combinations_with_replacement(
        product(range(pieces), (-1, 0, 1)), max_edits
    ):
        intact_piece = max(
            range(pieces),
            key=lambda piece: min(
                (abs(piece - index) for index, _ in edits), default=0
            ),
        )
        shift = sum(
            length_delta for index, length_delta in edits if index < intact_piece
        )
        alignments.add(
            (sum(length_delta for _, length_delta in edits), intact_piece, shift)
        )
    return alignments


def _init_signatures(texts: DataFrame) -> DataFrame:
    """Give each non-null row a scope-only signature, with the full text as `rest` and the length change unset."""
    non_null = texts.where("scope IS NOT NULL AND text IS NOT NULL")
    return non_null.selectExpr(
        "scope",
        "text",
        "text AS rest",
        "int(NULL) AS growth",
        "xxhash64(scope) AS signature",
    )


def _signed(texts: DataFrame, readings: set[_Alignment], pieces: int) -> DataFrame:
    """Emit each row once per alignment matching its `growth`, moving that piece from `rest` into the signature."""
    alignments_sql = (
        "array("
        + ", ".join(f"array{alignment}" for alignment in sorted(readings))
        + ")"
    )
    length_delta, piece, shift = (f"reading[{index}]" for index in range(3))
    length = f"(length(rest) - {length_delta})"
    start = f"int({length} * {piece} div {pieces})"
    end = f"int({length} * ({piece} + 1) div {pieces})"
    span = f"{start} + {shift} + 1, {end} - {start}"
    updated_cols = {
        "signature": F.expr(
            f"xxhash64(signature, {length}, {piece}, substring(rest, {span}))"
        ),
        "rest": F.expr(f"overlay(rest, '', {span})"),
        "growth": F.expr(length_delta),
    }
    return (
        checkpoint(texts.repartition(task_count(texts.sparkSession), "scope", "rest"))
        .selectExpr("*", f"explode({alignments_sql}) AS reading")
        .where(f"growth IS NULL OR growth = {length_delta}")
        .withColumns(updated_cols)
        .drop("reading")
    )


def _select_join_columns(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select only the join keys and text from each side."""
    # Hint a sort-merge join: size estimates ignore exploded rows, so the planner might broadcast a large side.
    return left.selectExpr(*_JOIN_KEYS, "text AS left_text"), right.selectExpr(
        *_JOIN_KEYS, "text AS right_text"
    ).hint("merge")
