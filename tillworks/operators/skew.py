"""Skew-aware joins and row expansion that distribute hot keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.warehouse import checkpoint, materialize

# Salt cells are hash-partitioned, so the load is balanced only if each task gets several small cells.
_CELLS_PER_TASK = 16


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose workload is much larger than its input."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count_for_rows(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return a task count that uses all cores and limits each task to about `rows_per_task` rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


def forget_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the existing partitioning on `keys` from the planner without changing the data.

    Spark reuses a partitioning to avoid a shuffle, but it can only split a hot key at a shuffle boundary.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, keeping the join eligible for AQE skew optimization.

    This replaces a window over `keys`, which would move every row of a key into one task. Spark splits
    a hot key only if both sides are shuffled and no downstream operator relies on the join's partitioning.
    """
    return forget_partitioning(
        df.join(forget_partitioning(agg_df, keys), list(keys), how), keys
    )


def join_aggregate_balanced(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    rows_per_task: int,
) -> DataFrame:
    """Inner-join like `join_aggregate`, with about `rows_per_task` rows per task.

    `count_col` holds each key's row count. AQE sizes tasks by compressed bytes, so one task can end up sorting
    millions of narrow, repetitive rows. This scales the task count with the row count instead, and salts any key
    that would take up much of a task.
    """
    agg_df = materialize(agg_df)
    num_tasks = task_count_for_rows(
        df.sparkSession, agg_df.agg(F.sum(count_col)).first()[0] or 0, rows_per_task
    )
    salt_counts = agg_df.withColumn(
        "_slices", F.ceil(F.col(count_col) * _CELLS_PER_TASK / rows_per_task)
    )
    hot_keys = F.broadcast(salt_counts.where("_slices > 1").select(*keys, "_slices"))
    # Include the source partition id so that duplicate rows can get different salts.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), F.coalesce("_slices", F.lit(1))
    )
    salted = df.join(hot_keys, list(keys), "left").select(
        *df.columns, F.xxhash64(*keys, salt).alias("_slot")
    )
    replicated = (
        salt_counts.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )
        .select(*agg_df.columns, F.xxhash64(*keys, "_slice").alias("_slot"))
        .withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    joined = salted.repartition(num_tasks, "_slot").join(
        replicated.repartition(num_tasks, "_slot").hint("merge"), "_slot"
    )
    # Use `between`: Spark would turn an equality into another join key and reshuffle both sides.
    for key in keys:
        joined = joined.where(
            F.col(key).between(F.col(f"_{key}"), F.col(f"_{key}"))
        ).drop(f"_{key}")
    return joined.drop("_slot")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `left_rows` and `right_rows` counts for each key present on both sides."""
    tagged = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    return (
        tagged.groupBy(*keys)
        .agg(
            F.count_if("_is_left").alias("left_rows"),
            F.count_if(~F.col("_is_left")).alias("right_rows"),
        )
        .where("left_rows > 0 AND right_rows > 0")
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str] = (),
    hot_pairs: int = 100_000,
) -> DataFrame:
    """Run a salted many-to-many inner join, for cases where a small input can produce a huge output.

    AQE measures skew in input bytes and misses output skew. Each key that produces more than `hot_pairs` pairs
    gets a salt grid proportional to its row counts on the two sides: each row is salted into one bucket on its own
    side and replicated to every bucket on the other. `counts` names columns holding the number of records a row
    represents; hot rows that differ only in those are pre-aggregated. Both sides are read more than once.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise ValueError(
            f"hot keys are recognized by hash, so {list(keys)} need the same types on both sides"
        )
    num_tasks = task_count(left.sparkSession)
    hashed = [df.withColumn("_key", F.xxhash64(*keys)) for df in (left, right)]
    salt_grids = checkpoint(
        _compute_salt_grids(count_rows_per_key(*hashed, ["_key"]), hot_pairs, num_tasks)
    )
    if salt_grids.isEmpty():
        return left.join(right, list(keys))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        hot_rows = join_aggregate(df, salt_grids, ["_key"])
        if sum_exprs := [
            F.sum(name).alias(name) for name in counts if name in df.columns
        ]:
            hot_rows = hot_rows.groupBy(*hot_rows.drop(*counts).columns).agg(*sum_exprs)
        return (
            hot_rows.withColumn(salt_col, F.pmod(F.hash(*df.columns), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .drop("_key")
            .repartition(num_tasks, *keys, "_down", "_across")
        )

    cold_left, cold_right = (
        df.join(salt_grids, "_key", "anti").drop("_key") for df in hashed
    )
    # Force a sort-merge join: size estimates ignore exploded rows, so the planner might broadcast a large side.
    hot_right = salt_and_replicate(hashed[1], "_across", "_down").hint("merge")
    hot_joined = salt_and_replicate(hashed[0], "_down", "_across").join(
        hot_right, [*keys, "_down", "_across"]
    )
    return cold_left.join(cold_right, list(keys)).unionByName(
        hot_joined.drop("_down", "_across")
    )


def _compute_salt_grids(
    key_counts: DataFrame, hot_pairs: int, num_tasks: int
) -> DataFrame:
    """Compute each hot key's left (`_down`) and right (`_across`) salt bucket counts, minimizing replication."""
    return (
        key_counts.withColumn("pairs", F.expr("double(left_rows) * right_rows"))
        .where(F.col("pairs") > hot_pairs)
        .withColumn(
            "cells",
            F.least(F.col("pairs") / hot_pairs, F.lit(num_tasks)) * _CELLS_PER_TASK,
        )
        .withColumn(
            "_down",
            F.expr(
                "int(ceil(least(sqrt(cells * left_rows / right_rows), cells, left_rows)))"
            ),
        )
        .selectExpr(
            "_key", "_down", "int(ceil(least(cells / _down, right_rows))) AS _across"
        )
    )


def repeat_rows(df: DataFrame, count_col: str, run_length: int = 100_000) -> DataFrame:
    """Repeat each row by the positive count in `count_col`, then drop that column.

    Only rows with more than `run_length` copies are shuffled: they are split into chunks, which are
    repartitioned before being exploded.
    """
    chunks = df.where(F.col(count_col) > run_length).withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(run_length))),
    )
    repartitioned = (
        chunks.repartition(task_count(df.sparkSession), *chunks.columns)
        .withColumn(
            count_col, F.least(F.col(count_col) - F.col("_start"), F.lit(run_length))
        )
        .drop("_start")
    )
    return (
        df.where(F.col(count_col) <= run_length)
        .union(repartitioned)
        .withColumn(
            "_copy",
            F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int"))),
        )
        .drop(count_col, "_copy")
    )


def join_with_duplicates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `fan_out_join` on inputs that may have many duplicate rows, which would all get the same salt."""
    weighted_sides = left.withColumn("_left", F.lit(1)), right.withColumn(
        "_right", F.lit(1)
    )
    joined = fan_out_join(*weighted_sides, keys, counts=["_left", "_right"])
    return repeat_rows(
        joined.withColumn("_times", F.expr("_left * _right")).drop("_left", "_right"),
        "_times",
    )
