"""Row numbers, ranks and running maxima, without sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.operators.skew import join_aggregate
from tillworks.sources.warehouse import checkpoint

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_positions(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "row_position"
) -> DataFrame:
    """Sort by `order_by` and add consecutive zero-based row numbers.

    The sort is range-partitioned; each partition numbers its own rows, offset by the sizes of earlier partitions.
    Tied rows share a partition, so end `order_by` with a tie-breaker if there can be many ties.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = F.get(
        F.expr("array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"),
        partition_id,
    )
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )


def with_global_rank(
    df: DataFrame, value_col: str, unique_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with a larger `value_col`, which must not be null."""
    ordered = with_positions(df, [F.desc(value_col), unique_col], "_position")
    ranks = ordered.groupBy(value_col).agg((F.min("_position") + 1).alias(output_col))
    return join_aggregate(ordered, ranks, [value_col]).select(*df.columns, output_col)


def with_group_positions(
    df: DataFrame, group_col: str, unique_col: str, output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group, ordered by `unique_col`. Scales to groups of any size."""
    ordered = with_positions(df, [group_col, unique_col], output_col)
    offsets = ordered.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    return join_aggregate(ordered, offsets, [group_col]).select(
        *df.columns, (F.col(output_col) - F.col("_start")).alias(output_col)
    )


def top_rows(df: DataFrame, sort_col: str, n: int) -> DataFrame:
    """Return the `n` rows with the largest `sort_col`, breaking ties by the other columns ascending. Nulls sort last."""
    tie_breakers = [F.asc_nulls_last(name) for name in df.columns if name != sort_col]
    return df.orderBy(F.desc_nulls_last(sort_col), *tie_breakers).limit(n)


def get_rows_at_positions(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    positions: Sequence[int],
    head_size: int = 10_000,
) -> DataFrame:
    """Return the rows at the given zero-based positions in sort order, with `row_position` added.

    If all positions fall within the first `head_size` rows, a per-partition top-N replaces the full sort.
    """
    row_limit = max(positions, default=-1) + 1
    candidates = (
        df.orderBy(*order_by).limit(row_limit) if row_limit <= head_size else df
    )
    return with_positions(candidates, order_by).where(
        F.col("row_position").isin(list(positions))
    )


def value_ranks(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each distinct (key, value) with its `count`, descending `rank` and `dense_rank`, and the key's `maximum`.

    The window runs over pre-aggregated counts, so even a heavily skewed key contributes only one row per
    distinct value. Use `join_aggregate_balanced` to join the ranks back to the input rows.
    """
    rank_window = Window.partitionBy(key_col).orderBy(F.desc(value_col))
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.groupBy(key_col, value_col)
        .count()
        .select(
            key_col,
            value_col,
            "count",
            (F.sum("count").over(cumulative_window) - F.col("count") + 1).alias("rank"),
            F.row_number().over(rank_window).alias("dense_rank"),
            F.first(value_col).over(cumulative_window).alias("maximum"),
        )
    )


def with_running_max(
    df: DataFrame, key_col: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum `value_col` per key at or before each row's timestamp. Keys and timestamps must not be null.

    One window covers a key's distinct timestamps within a day and another its days, so neither spans all its rows.
    """
    timestamp_max = checkpoint(
        df.groupBy(key_col, time_col).agg(F.max(value_col).alias(output_col))
    ).withColumn("_day", F.to_date(time_col))
    intraday_window = Window.partitionBy(key_col, "_day").orderBy(time_col)
    prior_days_window = (
        Window.partitionBy(key_col)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = timestamp_max.groupBy(key_col, "_day").agg(
        F.max(F.max(output_col)).over(prior_days_window).alias("_carried")
    )
    running_max = (
        timestamp_max.withColumn(output_col, F.max(output_col).over(intraday_window))
        .join(prior_days_max, [key_col, "_day"])
        .select(key_col, time_col, F.greatest(output_col, "_carried").alias(output_col))
    )
    return join_aggregate(df, running_max, [key_col, time_col]).select(
        *df.columns, output_col
    )
