from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, random_text
from tests.support import row_multiset, get_physical_plan
from tillworks.llm import frames
from tillworks.llm.frames import (
    broadcast_if_small,
    ensure_deterministic_order,
    deduplicate_by_id,
    sample_by_id,
    materialize_and_cleanup,
)
from tillworks.sources.literals import literal_table


def test_row_order_is_deterministic_after_shuffle(spark, rng):
    rows = [(doc_id, random_text(rng, 3)) for doc_id in range(200)]
    shuffled_dfs = [
        make_documents(spark, dict(input_rows)).repartition(3, "doc_id")
        for input_rows in (rows, rows[::-1])
    ]
    assert shuffled_dfs[0].collect() != shuffled_dfs[1].collect()
    forward_result, reversed_result = (
        ensure_deterministic_order(docs, "doc_id").collect() for docs in shuffled_dfs
    )
    assert forward_result == reversed_result


def test_skips_sort_for_file_scan(spark):
    scan = materialize_and_cleanup(make_documents(spark, ["b", "a"])).where(
        "text != ''"
    )
    assert "Sort" not in get_physical_plan(ensure_deterministic_order(scan, "doc_id"))


def test_deduplicate_by_id_keeps_row_with_min_text(spark):
    rows = [
        (1, "b", "x"),
        (1, "a", "y"),
        (2, None, "z"),
        (2, "c", "z"),
        (3, "d", None),
        (None, "e", "x"),
    ]
    docs = literal_table(spark, rows, "doc_id long, text string, source string")
    assert row_multiset(deduplicate_by_id(docs)) == {
        (1, "a", "y"): 1,
        (2, None, "z"): 1,
        (3, "d", None): 1,
    }


def test_broadcasts_only_within_row_limit(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    plans = [
        get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(n_rows)), "id")
        )
        for n_rows in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"))
    sample = row_multiset(sample_by_id(ids, 70))
    assert len(sample) == 70 and sample == row_multiset(
        sample_by_id(ids.repartition(7), 70)
    )
