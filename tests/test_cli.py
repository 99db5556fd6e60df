"""End-to-end tests for the CLI commands."""

import logging
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.awkward_data import HEADER
from tests.support import row_multiset
from tillworks.cli import execute, main
from tillworks.plans.identity_resolution import IncrementalMatching
from tillworks.queries.inputs import party_paths
from tillworks.streaming.sales import DailyTotals

EXPECTED_DAILY_TOTALS = {(date(2024, 1, 5), 2, 3.0): 1, (date(2024, 1, 20), 1, 4.0): 1}


def run(*args):
    main(["--no-metastore", *map(str, args)])


@pytest.fixture
def sales_options(tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{HEADER}\n1,A,CUP,2,1/5/2024 8:01,1.5,7,Arn\n2,A,CUP,1,1/20/2024 8:01,4,7,Arn\n"
    )
    location_args = [
        "--input",
        input_dir,
        "--warehouse",
        warehouse.root,
        "--namespace",
        warehouse.namespace,
    ]
    return [*location_args, "--timestamp-format", "M/d/yyyy H:mm"]


def test_stream_resumes_in_new_process_without_metastore(
    sales_options, warehouse, tmp_path
):
    run("sales-stream", "daily_totals", *sales_options)
    (tmp_path / "inbox" / "b.csv").write_text(
        f"{HEADER}\n3,A,CUP,4,1/5/2024 9:00,1,7,Arn\n"
    )
    command = [
        sys.executable,
        "-m",
        "tillworks",
        "--no-metastore",
        "--master",
        "local[2]",
    ]
    args = ["sales-stream", "daily_totals", *map(str, sales_options)]
    subprocess.run(
        [*command, *args], cwd=Path(__file__).parents[1], check=True, timeout=600
    )
    assert row_multiset(DailyTotals(warehouse).result()) == {
        (date(2024, 1, 5), 6, 7.0): 1,
        (date(2024, 1, 20), 1, 4.0): 1,
    }


def test_resolve_and_match_delivery_agree(spark, awkward_data, warehouse, tmp_path):
    consumers_path, partners_path = party_paths(awkward_data)
    rule_args = ["--rules", "email", "name"]
    warehouse_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    run(
        "resolve",
        "--consumers",
        consumers_path,
        "--partners",
        partners_path,
        *rule_args,
        "--output",
        tmp_path / "out",
    )
    run(
        "match-delivery",
        "--name",
        "theirs",
        "--partners",
        partners_path,
        *rule_args,
        *warehouse_args,
    )
    run(
        "match-delivery",
        "--name",
        "ours",
        "--consumers",
        consumers_path,
        *rule_args,
        *warehouse_args,
    )
    detail_rows = row_multiset(
        spark.read.csv(str(tmp_path / "out" / "match_detail"), header=True)
    )
    assert detail_rows and detail_rows == row_multiset(
        IncrementalMatching(warehouse).detail()
    )


def test_migrate_adopt_and_compact(spark, warehouse, tmp_path):
    data_dir = str(tmp_path / "old users")
    table_name = warehouse.table("users").name
    users_df = spark.range(1).selectExpr("id", "'007' AS section")
    users_df.write.parquet(data_dir, partitionBy="section")
    run(
        "migrate",
        "--table",
        table_name,
        "--folder",
        data_dir,
        "--partition-by",
        "section",
        "--metadata-path",
        tmp_path,
    )
    users_df.write.parquet(data_dir, partitionBy="section", mode="append")
    run("adopt", "--table", table_name)
    run("compact", "--table", table_name)
    assert row_multiset(spark.table(table_name)) == {(0, "007"): 2}
    assert len(spark.table(table_name).inputFiles()) == 1


def test_run_writes_builtin_job_output(spark, awkward_data, tmp_path):
    run("run", "top_k", "--data", awkward_data, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_run_passes_parameters_to_job(spark, awkward_data):
    def run_job(job, parameter):
        return execute(
            spark, ["run", job, "--data", awkward_data, "--param", parameter]
        )

    assert run_job("top_k", "count=2").count() == 2
    assert sorted(
        row.row_position
        for row in run_job("rows_at_positions", "positions=0,3").collect()
    ) == [0, 3]
    assert {
        row.product_color
        for row in run_job("monthly_color_revenue", "palette=RED").collect()
    } == {"RED", "NOCOLOR"}
    assert run_job(
        "sql_over_view", "statement=SELECT 1, 2 FROM people WHERE 1=1"
    ).first() == (1, 2)
    with pytest.raises(ValueError, match="takes the parameters"):
        run_job("top_k", "colour=RED")


def test_create_append_adopt_a_folder_and_show_properties(
    spark, warehouse, tmp_path, capsys
):
    table_args = ["--table", warehouse.table("users").name]
    create_args = [
        "create",
        *table_args,
        "--schema",
        "id bigint, section string",
        "--partition-by",
        "section",
    ]
    create_args += [
        "--data-path",
        warehouse.path("users"),
        "--metadata-path",
        "/lake/meta",
    ]
    run(*create_args)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        run(*create_args)
    users_df = spark.range(1).selectExpr("'007' AS section", "id")
    users_df.write.parquet(str(tmp_path / "load"))
    users_df.write.parquet(str(tmp_path / "outside"), partitionBy="section")
    run("append", *table_args, "--input", tmp_path / "load")
    run("adopt", *table_args, "--folder", tmp_path / "outside")
    run("show-properties", *table_args)
    assert "/lake/meta" in capsys.readouterr().out

    statement = "SELECT count(*) + :more FROM users WHERE section = :section"
    new_namespace_args = [
        "--warehouse",
        warehouse.root,
        "--namespace",
        f"{warehouse.namespace}_later",
    ]
    param_args = ["--param", "section=007", "--param", "more=0.5"]
    assert execute(
        spark, ["sql", statement, *new_namespace_args, *param_args]
    ).first() == (2.5,)
