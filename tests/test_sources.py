"""Tests for file, database, literal and synthetic data sources."""

import json
import math
import random
import re
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Row
from tests.support import row_multiset
from tillworks import Database
from tillworks.identity.matching import Matcher
from tillworks.queries import exploration
from tillworks.sources import synthetic
from tillworks.sources.files import export, read_dataset
from tillworks.sources.filesystem import CommitLog
from tillworks.sources.literals import literal_table
from tillworks.sources.warehouse import materialize, get_checkpoint_dir


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_round_trips_arbitrary_strings(spark, warehouse, file_format):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "\U0001f6d2",
        "null",
        "\\N",
        "﻿",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(1500)),
    ]
    rows = [(None, None), ("", ""), *zip(texts, reversed(texts), strict=True)]
    df = literal_table(spark, rows, "one string, other string")
    assert row_multiset(export(df, warehouse.path("texts"), file_format)) == Counter(
        rows
    )


def test_export_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for section in ("old", "007"):
        df = literal_table(spark, [(section, 1)], "section string, id int")
        exported_df = export(df, warehouse.path("users"), "parquet", ["section"])
    assert row_multiset(exported_df) == {("007", 1): 1}


def days(spark, *rows):
    return literal_table(spark, rows, "day date, items bigint")


def test_upsert_replaces_matching_keys_including_null_and_preserves_other_rows(
    spark, database
):
    database.append(
        days(spark, (None, 1), (date(2024, 1, 1), 2), (date(2024, 1, 2), 3)), "totals"
    )
    for _ in range(2):
        database.upsert(
            days(spark, (None, 7), (date(2024, 1, 2), None), (date(2024, 1, 3), 9)),
            "totals",
            ["day"],
        )
    expected = [
        (None, 7),
        (date(2024, 1, 1), 2),
        (date(2024, 1, 2), None),
        (date(2024, 1, 3), 9),
    ]
    assert row_multiset(database.read(spark, "totals")) == Counter(expected)


def test_append_preserves_source_duplicates_and_deduplicates_task_retries(
    spark, database, monkeypatch
):
    original_insert = Database._insert
    monkeypatch.setattr(
        Database, "_insert", lambda *args: [original_insert(*args) for _ in range(2)]
    )
    database.append(days(spark, (None, 1), (None, 1), (date(2024, 1, 1), 2)), "totals")
    assert row_multiset(database.read(spark, "totals")) == {
        (None, 1): 2,
        (date(2024, 1, 1), 2): 1,
    }


def test_failed_upsert_rolls_back_and_drops_staging_table(spark, database):
    database.append(
        days(spark, (None, 1)).selectExpr("day", "int(items) AS items"), "totals"
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.upsert(days(spark, (None, 2**40)), "totals", ["day"])
    assert row_multiset(database.read(spark, "totals")) == {(None, 1): 1}
    assert database.read(spark, "sys.systables").where("TABLETYPE = 'T'").count() == 1


def test_database_reads_session_config_and_omits_password_from_repr(spark, configure):
    # The URL and password are dummy test values.
    configure("spark.tillworks.jdbc.url", "jdbc:postgresql://db.example/sales")
    configure("spark.tillworks.jdbc.password", "made-up")
    database = Database.from_session(spark)
    assert database == Database(
        "jdbc:postgresql://db.example/sales", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_commit_log_rejects_overwriting_an_entry(spark, warehouse):
    commit_log = CommitLog(spark, warehouse.path("ledger"))
    assert commit_log.names() == []
    name = "2024/01/05 08:00"
    commit_log.record(name, ["é.csv"])
    with pytest.raises(FileExistsError):
        commit_log.record(name, [])
    assert (commit_log.names(), commit_log.read(name), "other" in commit_log) == (
        [name],
        ["é.csv"],
        False,
    )


def test_materialize_writes_to_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path) for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


@pytest.mark.parametrize(
    ("rows", "schema", "columns"),
    [
        ([("a", None), (None, 2)], "name string, age bigint", ["name", "age"]),
        ([("a", None), (None, 2)], ["name", "age"], ["name", "age"]),
        ([Row(name="a", age=None), Row(age=2, name=None)], None, ["name", "age"]),
        ([("a", None), (None, 2)], None, ["_1", "_2"]),
    ],
)
def test_literal_table_accepts_supported_row_and_schema_formats(
    spark, rows, schema, columns
):
    df = literal_table(spark, rows, schema)
    assert df.dtypes == list(zip(columns, ["string", "bigint"], strict=True))
    assert row_multiset(df) == {("a", None): 1, (None, 2): 1}


def test_limit_rows_returns_subset_of_input(spark, any_data):
    all_rows = row_multiset(read_dataset(spark, any_data, "consumer_identities"))
    preview = row_multiset(exploration.limit_rows(spark, any_data))
    assert preview <= all_rows
    assert preview.total() == min(1000, all_rows.total())


def test_synthetic_users_match_expected_distributions(spark, sample_data):
    num_users = read_dataset(spark, sample_data, "user_accounts").count()
    users = exploration.generate_users(spark, sample_data).collect()
    distributions = {
        "uniform": ({"category_1": 1 / 2, "category_2": 1 / 2}, 5),
        "skewed": ({"cat_1": 5 / 7, "cat_2": 1 / 7, None: 1 / 7}, 3),
    }
    for variant, (category_probabilities, num_sections) in distributions.items():
        rows = sorted(user[1:] for user in users if user.variant == variant)
        assert [row[:3] for row in rows] == [
            (n, f"name_{n}", f"name_{n}@email.example") for n in range(num_users)
        ]
        observed_counts = Counter(row[3:] for row in rows)
        assert len(observed_counts) == len(category_probabilities) * num_sections
        for (category, _), count in observed_counts.items():
            probability = category_probabilities[category] / num_sections
            assert abs(count - num_users * probability) <= 5 * math.sqrt(
                num_users * probability * (1 - probability)
            )


def test_synthetic_identities_are_well_formed_and_can_be_matched(spark, sample_data):
    df = exploration.generate_identities(spark, sample_data)
    rows = df.collect()
    assert len(rows) == read_dataset(spark, sample_data, "consumer_identities").count()
    assert len(rows) == len({row.email for row in rows})
    assert {row.phone_number.isdigit() for row in rows} == {True, False}
    for row in rows:
        name = json.loads(row.name)
        address = json.loads(row.address)
        assert [*name, *address] == [
            "first_name",
            "last_name",
            "address1",
            "city",
            "state",
            "zip",
        ]
        assert all([*name.values(), *address.values()])
        assert re.fullmatch(
            r"[0-9a-f]{7}\|\d+ .+\|\d{5}",
            "|".join([row.id, address["address1"], address["zip"]]),
        )
        assert re.fullmatch(
            r"[^@]+@(example\.(com|org)|\w+\.(example|test))", row.email
        )
        assert sum(map(str.isdigit, row.phone_number)) >= 10
    assert Matcher.of(df, df, ["address"]).matched_consumers().count() == len(
        {row.id for row in rows}
    )


@pytest.mark.parametrize(
    "generate", [synthetic.synthetic_users, synthetic.synthetic_identities]
)
def test_synthetic_rows_depend_on_seed_but_not_partition_count(
    spark, configure, generate
):
    baseline = row_multiset(generate(spark, 50, seed=1))
    configure("spark.sql.leafNodeDefaultParallelism", "7")
    assert (
        row_multiset(generate(spark, 50, seed=1))
        == baseline
        != row_multiset(generate(spark, 50, seed=2))
    )
