"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents, repeated for every allowed epoch. A document's virtual finish
time is its queue's cumulative word count divided by the source's target. Sorting by that time interleaves the queues
so that every prefix of the mix has the target proportions. The mix ends when the budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_id,
    materialize_and_cleanup,
)
from tillworks.sources.literals import lookup_table

MAX_SOURCES = 100_000

Source = str | None


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return materialized rows (doc_id, source, size), where size is the word count, or 0 for a null text.

    Null is treated as a separate source. Rows are deduplicated by id, and rows without an id are dropped.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize_and_cleanup(
        deduplicate_by_id(docs).select("doc_id", "source", size.alias("size"))
    )


def source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return word counts by source, in code point order with null last. Raise if there are over `MAX_SOURCES`."""
    sizes = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    return dict(sizes)


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float | Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate `budget` across sources by weight, capping each at `max_epochs` times its size.

    Any excess from capped sources is redistributed to the others by weight. A source without a weight gets zero.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def build_mix_schedule(
    doc_sizes: DataFrame,
    targets: Mapping[Source, Fraction],
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Return schedule rows (position, doc_id, source, epoch, size), where position counts the preceding words.

    The budget is the sum of the targets. Documents are never split, so the mix may fall short by less than one
    document. Documents without words are skipped, ties are broken by source name, and the same seed gives the same mix.
    """
    sizes = {
        source: size
        for source, size in source_sizes(doc_sizes).items()
        if targets.get(source)
    }
    queue_offsets = accumulate(
        (max_epochs * size for size in sizes.values()), initial=0
    )
    queues = lookup_table(
        doc_sizes.sparkSession,
        [
            (source, queue_id, offset, float(targets[source]))
            for queue_id, (source, offset) in enumerate(zip(sizes, queue_offsets))
        ],
        "name string, queue int, queue_start long, target double",
    )
    queued_docs = (
        doc_sizes.where("size > 0")
        .join(queues, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
        .drop("name")
    )
    shuffle_order = [
        "queue",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id"),
        "doc_id",
    ]
    finish_time = (F.col("position") - F.col("queue_start") + F.col("size")) / F.col(
        "target"
    )
    doc_finish_times = _with_cumulative_position(queued_docs, shuffle_order).select(
        "doc_id", "source", "epoch", "size", finish_time.alias("finish")
    )
    return (
        _with_cumulative_position(
            doc_finish_times, ["finish", "source", "epoch", "doc_id"]
        )
        .where(F.col("position") + F.col("size") <= int(sum(targets.values())))
        .select("position", "doc_id", "source", "epoch", "size")
    )


def apply_mix_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one document row per schedule entry, adding or replacing `position` and `epoch`."""
    schedule_entries = schedule.select("doc_id", "position", "epoch")
    return (
        deduplicate_by_id(docs)
        .drop("position", "epoch")
        .join(schedule_entries, "doc_id")
    )


def _with_cumulative_position(df: DataFrame, sort_keys: Sequence) -> DataFrame:
    """Add `position`, the cumulative `size` of all preceding rows when ordered by `sort_keys`.

    The sort is range-partitioned, so a skewed source spans many partitions. Each partition computes its own running
    sum and adds a single offset, the total of all preceding partitions.
    """
    sorted_df = materialize_and_cleanup(
        df.orderBy(*sort_keys).withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_totals = dict(sorted(sorted_df.groupBy("range").sum("size").collect()))
    partition_offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = F.col("range_start") + F.sum("size").over(running_window) - F.col("size")
    return sorted_df.join(
        lookup_table(df.sparkSession, partition_offsets, "range int, range_start long"),
        "range",
    ).select(*df.columns, position.alias("position"))
