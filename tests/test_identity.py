"""Tests for identity matching behavior that reference SQL cannot express. All personal records are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    Outage,
    assert_matches_sql,
    row_multiset,
    fail_on_call,
    sql_rows,
)
from tillworks.identity import coverage, crosswalks
from tillworks.identity.keys import (
    KEY_SCHEMA,
    raw_keys,
    standard_keys,
    prefilter_partner_keys,
)
from tillworks.identity.matching import (
    Matcher,
    find_duplicate_accounts,
    match_detail,
    rule_counts,
)
from tillworks.identity.records import RECORD_SCHEMA
from tillworks.plans.identity_resolution import IncrementalMatching, resolve
from tillworks.queries import identity, identity_sql
from tillworks.queries.inputs import party_paths, read_parties
from tillworks.sources.literals import literal_table


def make_address_records(spark, *addresses):
    rows = [
        (
            record_id,
            None,
            None,
            json.dumps(
                {"address1": street, "city": city, "state": "Fen", "zip": zip_code}
            ),
            None,
        )
        for record_id, street, city, zip_code in addresses
    ]
    return literal_table(spark, rows, RECORD_SCHEMA)


def test_address_matches_once_by_city_or_zip_and_punctuation_requires_symmetric_mode(
    spark,
):
    consumers_df = make_address_records(
        spark,
        ("plain", "1 Oru St", "Bel", "11111"),
        ("flat", "1 Oru St Apt. 5", "Ask", "9"),
    )
    partners_df = make_address_records(
        spark,
        ("both", "21 Oru Street", "Bel", "11111-2222"),
        ("zip", "1 Oru St", None, 11111),
        ("flat", "1 Oru St Apt. 5", "Ask", "9"),
    )
    expected = [("plain", "both", "address"), ("plain", "zip", "address")]
    for symmetric, extra_matches in (
        (False, []),
        (True, [("flat", "flat", "address")]),
    ):
        detail_df = match_detail(
            rule_counts(
                Matcher.of(consumers_df, partners_df, symmetric=symmetric).hits()
            )
        )
        assert row_multiset(detail_df) == Counter(expected + extra_matches)


def test_keys_contain_no_plaintext_email(spark, awkward_data):
    keys = raw_keys(read_parties(spark, awkward_data)[0], ["email"]).collect()
    assert keys and "@" not in str(keys)


@pytest.mark.parametrize("rules", [[], ["fax"]])
def test_rejects_empty_or_unknown_rules(spark, awkward_data, rules):
    with pytest.raises(ValueError, match="rules must be"):
        Matcher.of(*read_parties(spark, awkward_data), rules)


def test_resolve_writes_six_stages_with_headers_and_can_ignore_email_case(
    spark, awkward_data, tmp_path
):
    def count_matched_pairs(**options):
        resolve(spark, *party_paths(awkward_data), str(tmp_path), ["email"], **options)
        return spark.read.csv(str(tmp_path / "match_detail"), header=True).count()

    assert count_matched_pairs() < count_matched_pairs(ignore_email_case=True)
    headers = {
        file.parent.name: file.read_text().partition("\n")[0]
        for file in Path(tmp_path).glob("*/*.csv")
    }
    fields = "email,first_name,last_name,address1,city,state,zip,cell_phone"
    assert headers == {
        "consumer_identifiers": "omni_id,id_type,id_value",
        "flat_partners": f"account_id,{fields}",
        "standard_partners": f"partner_id,{fields}",
        "record_matches": "omni_id,partner_id,match_type",
        "match_detail": "omni_id,partner_id,match_elements",
        "match_summary": "match_elements,omni_id_count,partner_id_count",
    }


def test_incremental_matching_equals_full_recompute_after_failure(
    spark, awkward_data, warehouse, monkeypatch
):
    consumers_df, partners_df = read_parties(spark, awkward_data)

    def load_batch(batch_id):
        # The first batch has no partners.
        batch_filters = (
            f"pmod(hash(*), 3) = {batch_id}",
            f"pmod(hash(*), 2) = {batch_id} - 1",
        )
        IncrementalMatching(warehouse).load(
            f"load {3 - batch_id}",
            consumers_df.where(batch_filters[0]),
            partners_df.where(batch_filters[1]),
        )

    load_batch(0)
    fail_on_call(
        monkeypatch, IncrementalMatching, "_merge", lambda *_: True, after=True
    )
    with pytest.raises(Outage):
        load_batch(1)
    for batch_id in (2, 1, 2):
        load_batch(batch_id)
    with pytest.raises(ValueError, match="earlier loads"):
        IncrementalMatching(warehouse, ["email"]).load(
            "other rules", consumers_df, partners_df
        )
    assert_matches_sql(
        IncrementalMatching(warehouse).detail(), identity_sql.MATCH_DETAIL, awkward_data
    )


def test_loads_with_nulls_duplicates_and_empty_inputs_preserve_all_matches(
    spark, warehouse
):
    def make_records(*rows):
        return literal_table(
            spark,
            [(record_id, phone, None, "{", email) for record_id, phone, email in rows],
            RECORD_SCHEMA,
        )

    blank_rows = ("null", None, None), ("empty", "", " ")
    consumer_row = ("caller", "5550100", None)
    partner_row = ("called", "202-555-0100", "kim@mail.example")
    matching = IncrementalMatching(warehouse)
    matching.load(
        "only phones",
        make_records(consumer_row, consumer_row, *blank_rows),
        make_records(partner_row, *blank_rows),
    )
    matching.load(
        "no phones",
        make_records(
            ("caller", None, "kim@mail.example"), (None, None, "kim@mail.example")
        ),
        make_records(),
    )
    matching.load("no consumers", make_records(), make_records(partner_row))
    assert row_multiset(matching.detail()) == {
        ("caller", "called", "email,email,phone,phone,phone,phone"): 1,
        (None, "called", "email,email"): 1,
    }


def test_prefilter_prunes_partner_keys_without_losing_matches(spark, sample_data):
    consumers_df, partners_df = read_parties(spark, sample_data)
    consumer_keys_df = raw_keys(consumers_df.where("pmod(hash(id), 100) = 0"))
    partner_keys_df = standard_keys(partners_df)
    filtered_keys_df = prefilter_partner_keys(partner_keys_df, consumer_keys_df)
    non_phone_filter = "match_type != 'phone'"
    assert (
        filtered_keys_df.where(non_phone_filter).count()
        < partner_keys_df.where(non_phone_filter).count() / 3
    )
    matches = row_multiset(Matcher.of_keys(consumer_keys_df, filtered_keys_df).hits())
    assert matches and matches == row_multiset(
        Matcher.of_keys(consumer_keys_df, partner_keys_df).hits()
    )


def test_hot_key_pair_count_can_exceed_int64(spark):
    keys_df = literal_table(
        spark,
        [(record_id, 10**11, "email", "", "filler", None) for record_id in "abc"],
        KEY_SCHEMA,
    )
    pair_counts = dict(coverage.count_match_pairs(Matcher(keys_df, keys_df)).collect())
    assert pair_counts == {"address": 0, "email": 9 * 10**22, "name": 0, "phone": 0}


@pytest.mark.parametrize("crowd", [0, 3])
def test_best_partners_are_unchanged_when_hot_keys_are_not_expanded(
    spark, awkward_data, crowd
):
    best_partners_df = crosswalks.select_best_partners(
        Matcher.of(*read_parties(spark, awkward_data)), crowd
    )
    assert_matches_sql(best_partners_df, identity_sql.BEST_PARTNERS, awkward_data)


def assert_stronger_pairs_win(selected_pairs, candidate_pairs):
    assert set(selected_pairs) <= set(candidate_pairs)
    consumer_scores, partner_scores = (
        {pair[side]: pair[2] for pair in selected_pairs} for side in (0, 1)
    )
    assert len(consumer_scores) == len(partner_scores) == len(selected_pairs)
    assert all(
        max(consumer_scores.get(consumer_id, 0), partner_scores.get(partner_id, 0))
        >= score
        for consumer_id, partner_id, score in candidate_pairs
    )


def test_one_to_one_omits_only_dominated_pairs(spark, any_data):
    selected_pairs = list(
        map(tuple, identity.match_one_to_one(spark, any_data).collect())
    )
    assert_stronger_pairs_win(
        selected_pairs, sql_rows(identity_sql.RULE_COUNTS, any_data)
    )


def test_one_to_one_omits_only_dominated_pairs_when_hot_keys_are_not_expanded(
    spark, awkward_data
):
    selected_pairs = crosswalks.one_to_one(
        Matcher.of(*read_parties(spark, awkward_data)), crowd=3
    ).collect()
    assert_stronger_pairs_win(
        list(map(tuple, selected_pairs)),
        sql_rows(identity_sql.RULE_COUNTS, awkward_data),
    )


def test_per_id_jobs_handle_placeholder_email_with_ten_billion_pairs(spark):
    null_columns = [
        f"string(NULL) AS {name}" for name in ("phone_number", "name", "address")
    ]
    records_df = spark.range(100_000).selectExpr(
        "string(id) AS id", *null_columns, "'none@mail.example' AS email"
    )
    matcher = Matcher.of(records_df, records_df)
    assert matcher.matched_consumers().count() == 100_000
    assert row_multiset(crosswalks.select_best_partners(matcher).drop("omni_id")) == {
        ("0", 1, 100_000): 100_000
    }
    count_exprs = ["count(*)", "count(DISTINCT omni_id)", "count(DISTINCT partner_id)"]
    crosswalk_counts_df = crosswalks.one_to_one(matcher).selectExpr(*count_exprs)
    assert row_multiset(crosswalk_counts_df) == {(100_000,) * 3: 1}


def test_duplicate_accounts_avoids_self_join_explosion_on_skewed_id(spark):
    null_columns = [f"string(NULL) AS {name}" for name in ("phone_number", "address")]
    columns = [
        "if(id = 0, 'other', 'busy') AS id",
        "string(id) AS name",
        "'busy@mail.example' AS email",
    ]
    duplicates_df = find_duplicate_accounts(
        spark.range(100_000).selectExpr(*columns, *null_columns)
    )
    assert row_multiset(duplicates_df) == {
        ("busy", "other", "email"): 1,
        ("other", "busy", "email"): 1,
    }


def test_estimated_overlap_is_within_tolerance(spark, any_data):
    contacts = sql_rows(identity_sql.CONTACTS, any_data)
    estimates = identity.approx_party_overlap(spark, any_data).collect()
    assert sorted(row.id_type for row in estimates) == ["email", "phone"]
    for id_type, *counts in estimates:
        consumer_values, partner_values = (
            {
                value
                for contact_party, _, contact_type, value in contacts
                if (contact_party, contact_type) == (party, id_type)
            }
            for party in ("consumer", "partner")
        )
        assert counts == pytest.approx(
            [
                len(consumer_values),
                len(partner_values),
                len(consumer_values & partner_values),
            ],
            abs=0.03 * len(consumer_values | partner_values),
        )


def test_similar_identities_have_exact_scores_and_high_recall(spark, any_data):
    expected = {
        (consumer_id, partner_id): similarity
        for consumer_id, partner_id, similarity in sql_rows(
            identity_sql.SIMILAR_RECORDS, any_data
        )
    }
    rows = identity.approx_similar_identities(spark, any_data).collect()
    actual = {
        (consumer_id, partner_id): similarity
        for consumer_id, partner_id, similarity in rows
    }
    assert len(actual) == len(rows) >= 0.95 * len(expected)
    assert (
        {(pair, 1.0) for pair, similarity in expected.items() if similarity == 1}
        <= actual.items()
        <= expected.items()
    )
