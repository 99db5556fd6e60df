from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words_of,
)
from tests.support import row_multiset
from tillworks.llm import mixing, queries
from tillworks.sources.files import read_dataset
from tillworks.sources.literals import literal_table


def make_source_docs(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return literal_table(
        spark, rows_with_ids, "doc_id long, source string, text string"
    )


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 45, None: 0, "d": 5}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert mixing.allocate_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 90,
        "c": 90,
        None: 0,
        "d": 0,
    }
    assert sum(mixing.allocate_budget(sizes, weights, 10_000, 2).values()) == 310


def test_schedule_matches_sequential_weighted_fair_queue(spark, rng, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (rng.choice(["hot"] * 6 + ["b", "c", None]), "w " * rng.randint(0, 9))
        for _ in range(600)
    ]
    doc_sizes = mixing.compute_doc_sizes(make_source_docs(spark, rows))
    targets = {"hot": Fraction(1500), "b": Fraction(1001, 3), None: Fraction(400)}

    doc_epochs = doc_sizes.withColumn("epoch", F.explode(F.lit([1, 2]))).where(
        "size > 0 AND NOT source <=> 'c'"
    )
    cumulative_sizes, queue = Counter(), []
    for doc_id, source, size, epoch in doc_epochs.orderBy(
        "epoch", F.xxhash64(F.lit(0), "epoch", "doc_id")
    ).collect():
        cumulative_sizes[source] += size
        queue.append(
            (
                cumulative_sizes[source] / float(targets[source]),
                source or "",
                (doc_id, source, epoch, size),
            )
        )
    sorted_entries = [entry for *_, entry in sorted(queue)]
    positions = accumulate((entry[-1] for entry in sorted_entries), initial=0)
    expected = [
        (position, *entry)
        for position, entry in zip(positions, sorted_entries)
        if position + entry[-1] <= sum(targets.values())
    ]

    assert row_multiset(mixing.build_mix_schedule(doc_sizes, targets, 2)) == Counter(
        expected
    )
    assert row_multiset(
        mixing.build_mix_schedule(doc_sizes.repartition(7), targets, 2)
    ) == Counter(expected)
    assert row_multiset(
        mixing.build_mix_schedule(doc_sizes, targets, 2, seed=1)
    ) != Counter(expected)


def test_sample_mix_approximates_source_targets(spark, sample_data):
    rows = collect_by_id(
        queries.source_mix(spark, sample_data).join(
            read_dataset(spark, sample_data, "documents"), "doc_id"
        )
    )
    assert len(rows) == 1000
    assert all(row.size == len(words_of(row.text)) for row in rows.values())
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows.values())
    targets = {row.source: row.target for row in rows.values()}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows.values())
    )
    for source, target in targets.items():
        source_rows = [row for row in rows.values() if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_handles_edge_case_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        ("é", "a b"),
        ("Z", None),
        ("a", "c"),
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(make_source_docs(spark, rows))
    )
    doc_sizes = mixing.compute_doc_sizes(docs)
    source_sizes = mixing.source_sizes(doc_sizes)
    assert list(source_sizes.items()) == [
        ("Z", 0),
        ("a", 1),
        ("é", 2),
        (None, sum(len(words_of(text)) for text in EDGE_CASE_TEXTS)),
    ]
    schedule = mixing.build_mix_schedule(
        doc_sizes,
        mixing.allocate_budget(source_sizes, dict.fromkeys(source_sizes, 1), 1000, 2),
        2,
    )
    expected = [
        (doc_id, epoch)
        for doc_id, (_, text) in enumerate(rows)
        if words_of(text)
        for epoch in (1, 2)
    ]
    assert row_multiset(
        mixing.apply_mix_schedule(docs, schedule).select("doc_id", "epoch")
    ) == Counter(expected)


def test_handles_empty_corpus(spark):
    assert (
        mixing.build_mix_schedule(
            mixing.compute_doc_sizes(make_source_docs(spark, [])),
            queries.mix_targets({}),
            2,
        ).collect()
        == []
    )
