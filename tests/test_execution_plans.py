"""Tests that job execution plans use pruned scans and equi-joins, and avoid single-partition stages."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import largest_task_share, get_physical_plan
from tillworks.identity.keys import (
    index_consumers,
    build_probe_keys,
    raw_keys,
    standard_keys,
    prefilter_partner_keys,
)
from tillworks.identity.matching import Matcher
from tillworks.plans.identity_resolution import IncrementalMatching
from tillworks.queries import exploration, identity, sales_analysis, tables
from tillworks.queries.inputs import read_parties
from tillworks.sources.files import export_in_order
from tillworks.sources.warehouse import materialize

JOBS = [
    sales_analysis.customer_running_max,
    sales_analysis.customer_top_purchases,
    sales_analysis.customer_peak_spend_day,
    sales_analysis.daily_sales_trend,
    sales_analysis.invoice_totals,
    sales_analysis.products_bought_together,
    identity.union_matches,
    identity.identity_clusters,
    identity.match_rate_by_state,
    identity.match_name_fuzzy,
    identity.approx_similar_identities,
]


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Provide a function that returns the physical plans of a result and all preceding checkpoints and Parquet writes."""
    plans = []

    def capture_plans(target, method_name, get_df):
        original = getattr(target, method_name)

        def spy(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target, method_name, spy)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda result_df: "".join([*plans, get_physical_plan(result_df)])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_nested_loop_single_partition_or_row_wise_python_udf(
    spark, awkward_data, all_plans, job
):
    plans = all_plans(job(spark, awkward_data))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Coalesce 1|BatchEvalPython", plans
    )


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (sales_analysis.customer_running_max, 2, 7),
        (sales_analysis.customer_top_purchases, 1, 1),
        (sales_analysis.approx_frequent_products, 1, 1),
        (sales_analysis.customer_cohort_retention, 1, 5),
    ],
)
def test_scan_and_shuffle_counts(
    spark, awkward_data, all_plans, configure, job, scans, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = all_plans(job(spark, awkward_data))
    assert (
        plans.count("FileScan") == scans
        and plans.count("Exchange hashpartitioning") <= shuffles
    )


def test_similar_identities_explodes_bands_once_and_materializes_no_arrays(
    spark, awkward_data, all_plans, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans = all_plans(identity.approx_similar_identities(spark, awkward_data))
    assert plans.count("Generate explode(bands") == 1
    assert not re.search("ReadSchema: .*array<", plans)


def make_email_keys(spark, count):
    columns = (
        "string(id) id",
        "1L copies",
        "'email' match_type",
        "'' scope",
        "string(id) value",
        "string(NULL) town",
    )
    return spark.range(count).selectExpr(*columns)


def test_consumer_keys_are_prefiltered_when_batch_is_too_large_to_broadcast(
    spark, all_plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    matcher = Matcher.of_arrivals(
        make_email_keys(spark, 20_000), make_email_keys(spark, 1_000)
    )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", all_plans(matcher.consumer_keys)
    )
    assert matcher.hits().count() == 1_000 <= matcher.consumer_keys.count() < 2_000


def test_partner_keys_are_prefiltered_without_shuffle_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    filtered_keys_df = prefilter_partner_keys(
        make_email_keys(spark, 20_000), make_email_keys(spark, 1_000)
    )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", get_physical_plan(filtered_keys_df)
    )
    assert (
        filtered_keys_df.where("int(id) < 1000").count()
        == 1_000
        <= filtered_keys_df.count()
        < 2_000
    )


def test_probing_scans_stored_keys_of_each_party_only_twice(
    spark, awkward_data, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    consumers_df, partners_df = read_parties(spark, awkward_data)
    consumers_df = materialize(raw_keys(consumers_df))
    partners_df = materialize(standard_keys(partners_df))
    probe_keys_df = build_probe_keys(
        prefilter_partner_keys(partners_df, consumers_df), index_consumers(consumers_df)
    )
    assert probe_keys_df.collect()
    # Exchange reuse only appears in the final adaptive plan, after execution.
    assert (
        get_physical_plan(probe_keys_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 4
    )


def test_incremental_load_does_not_scan_keys_just_to_count_them(
    spark, awkward_data, warehouse, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    counted_files = []
    original_count = dataframe_cls.count

    def count_spy(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    IncrementalMatching(warehouse).load("first", *read_parties(spark, awkward_data))
    assert not [file for file in counted_files if "/match_keys/" in file]


def test_top_purchases_applies_window_group_limit_before_shuffle(spark, awkward_data):
    plan = get_physical_plan(sales_analysis.customer_top_purchases(spark, awkward_data))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("sizes", [(50, 4_000), (4_000, 50)])
def test_skewed_join_key_on_either_side_is_spread_across_tasks(
    spark, tmp_path, warehouse, sizes
):
    # The email and name are synthetic.
    identity_columns = (
        "string(id) id",
        "'' phone_number",
        "'Kim' name",
        "'' address",
        "'none@mail.example' email",
    )
    for dataset, size, columns in [
        ("consumer_identities", sizes[0], identity_columns),
        ("partner_identities", sizes[1], identity_columns),
        ("staff_members", sizes[0], ("id", "'Kim' name", "id age")),
        ("staff_departments", sizes[1], ("'Kim' name", "string(id) department")),
    ]:
        spark.range(size, numPartitions=1).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{dataset}.parquet"
        )
    assert (
        largest_task_share(
            identity.match_email(spark, str(tmp_path)), expected_rows=200_000
        )
        < 0.5
    )
    rows_per_file = (
        tables.join_export(spark, str(tmp_path), warehouse)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in rows_per_file)
        == 200_000
        > 2 * max(count for _, count in rows_per_file)
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_data, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        sales_analysis.approx_quantity_quantiles(spark, awkward_data)
    )
    assert "GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<quantity:int,country:string>" in plan


def test_json_columns_are_parsed_once_and_only_when_needed(spark, awkward_data):
    assert (
        get_physical_plan(identity.identifier_quality(spark, awkward_data)).count(
            "from_json"
        )
        == 2
    )
    assert (
        get_physical_plan(identity.identity_households(spark, awkward_data)).count(
            "from_json"
        )
        == 1
    )


def test_sorted_output_spans_multiple_files_in_filename_order(
    spark, awkward_data, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = exploration.sort_rows(spark, awkward_data, warehouse).count()
    files = sorted(Path(warehouse.root).rglob("part-*"))
    assert len(files) > 1
    assert [
        position
        for file in files
        for position in pq.read_table(file)["row_position"].to_pylist()
    ] == list(range(row_count))


def test_ordered_export_preserves_order_across_folders(spark, tmp_path):
    export_in_order(
        spark.range(100, numPartitions=25),
        str(tmp_path / "out"),
        "id",
        files_per_folder=10,
    )
    files = sorted(tmp_path.rglob("part-*"))
    assert len({file.parent for file in files}) == 3
    assert [
        position for file in files for position in pq.read_table(file)["id"].to_pylist()
    ] == list(range(100))
