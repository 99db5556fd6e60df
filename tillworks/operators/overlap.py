"""Token overlap for given id pairs, without a cross join of their tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.warehouse import checkpoint


def find_shared_tokens(
    pairs: DataFrame,
    left_tokens: DataFrame,
    right_tokens: DataFrame,
    token_cols: Sequence[str],
    skew_threshold: int = 500,
) -> DataFrame:
    """Return a row with the pair and token for each token both ids share. The result may contain duplicates.

    `pairs` has two columns, the left and the right id. Each token table has its side's id column and `token_cols`.
    Each pair is expanded by its left id's tokens and semi-joined to the right id's. The direction is reversed if
    the left id has at least `skew_threshold` tokens, so a hot id does not produce tokens * pairs intermediate rows.
    """
    left_id, right_id = pairs.columns
    pairs = pairs.distinct()

    def match_tokens(
        pairs: DataFrame,
        probe: DataFrame,
        probe_id: str,
        lookup: DataFrame,
        lookup_id: str,
    ) -> DataFrame:
        return (
            pairs.join(probe, probe_id)
            .join(lookup, [lookup_id, *token_cols], "semi")
            .select(left_id, right_id, *token_cols)
        )

    hot_ids = checkpoint(
        left_tokens.groupBy(left_id).count().where(F.col("count") >= skew_threshold)
    )
    if hot_ids.isEmpty():
        return match_tokens(pairs, left_tokens, left_id, right_tokens, right_id)
    from_left = match_tokens(
        pairs.join(hot_ids, left_id, "anti"),
        left_tokens,
        left_id,
        right_tokens,
        right_id,
    )
    from_right = match_tokens(
        pairs.join(hot_ids, left_id, "semi"),
        right_tokens,
        right_id,
        left_tokens,
        left_id,
    )
    return from_left.union(from_right)
