"""Every job with one right answer agrees with its plain SQL on sample, awkward and empty data."""

from functools import partial

import pytest

from tests.support import assert_matches_sql
from tillworks.queries import (
    commands,
    exploration,
    exploration_sql,
    identity,
    identity_sql,
    sales_analysis,
    sales_analysis_sql,
    tables,
    tables_sql,
)
from tillworks.session import run_concurrently

SQL_BY_JOB = {
    sales_analysis.customer_running_max: sales_analysis_sql.RUNNING_MAX,
    sales_analysis.customer_top_purchases: sales_analysis_sql.TOP_PURCHASES,
    sales_analysis.customer_peak_spend_day: sales_analysis_sql.PEAK_SPEND_DAYS,
    sales_analysis.monthly_color_revenue: sales_analysis_sql.MONTHLY_COLOR_REVENUE,
    sales_analysis.top_products_by_country: sales_analysis_sql.BEST_SELLERS,
    sales_analysis.sales_calendar_totals: sales_analysis_sql.CALENDAR_TOTALS,
    sales_analysis.daily_sales_trend: sales_analysis_sql.REVENUE_TREND,
    sales_analysis.arrival_lateness: sales_analysis_sql.LATE_TOTALS,
    sales_analysis.invoice_totals: sales_analysis_sql.INVOICE_TOTALS,
    sales_analysis.customer_value_summary: sales_analysis_sql.CUSTOMER_VALUES,
    sales_analysis.product_return_rates: sales_analysis_sql.RETURN_RATES,
    sales_analysis.products_bought_together: sales_analysis_sql.BOUGHT_TOGETHER,
    sales_analysis.frequent_product_sets: sales_analysis_sql.FREQUENT_ITEMSETS,
    identity.resolve_identities: identity_sql.ADDRESS_SUMMARY,
    identity.resolve_identities_all_rules: identity_sql.ALL_RULES_SUMMARY,
    identity.unpivot_identifiers: identity_sql.CONSUMER_IDENTIFIERS,
    identity.flatten_identity: identity_sql.FLAT_PARTNERS,
    identity.standardize_identities: identity_sql.STANDARDIZED_PARTNERS,
    identity.match_address: identity_sql.ADDRESS_MATCHES,
    identity.match_email: identity_sql.EMAIL_MATCHES,
    identity.match_name: identity_sql.NAME_MATCHES,
    identity.match_phone: identity_sql.PHONE_MATCHES,
    identity.match_detail: identity_sql.MATCH_DETAIL,
    identity.resolve_identities_symmetric: identity_sql.SYMMETRIC_DETAIL,
    identity.match_within_party: identity_sql.DUPLICATE_ACCOUNTS,
    identity.best_partner_match: identity_sql.BEST_PARTNERS,
    identity.match_rate_by_state: identity_sql.MATCH_RATES,
    identity.unmatched_identities: identity_sql.UNMATCHED_IDS,
    identity.match_rule_accuracy: identity_sql.RULE_ACCURACY,
    identity.signup_match_volume: identity_sql.SIGNUP_MATCH_VOLUME,
    identity.identifier_quality: identity_sql.FIELD_QUALITY,
    identity.shared_identifiers: identity_sql.SHARED_CONTACTS,
    identity.identity_households: identity_sql.HOUSEHOLDS,
    identity.match_name_fuzzy: identity_sql.FUZZY_NAME_MATCHES,
    identity.identity_clusters: identity_sql.CLUSTER_MEMBERS,
    identity.golden_identities: identity_sql.GOLDEN_RECORDS,
    identity.union_matches: identity_sql.ALL_MATCHES,
    tables.join_export: tables_sql.STAFF_BY_DEPARTMENT,
    tables.write_parquet_partitioned: tables_sql.PARTITIONED_USERS,
    tables.table_create_append: tables_sql.USERS,
    tables.migrate_files_to_table: tables_sql.PARTITIONED_USERS,
    tables.table_merge_changes: tables_sql.MERGED_USERS,
    exploration.row_count: exploration_sql.DATASET_SIZES,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.sort_rows: exploration_sql.SORTED_LINES,
    exploration.top_k: exploration_sql.LARGEST_LINES,
    exploration.rows_at_positions: exploration_sql.SPOT_CHECK,
    exploration.range_source: exploration_sql.INTEGER_SEQUENCE,
    exploration.from_rows: exploration_sql.USER_AUDIENCES,
    sales_analysis.customer_cohort_retention: sales_analysis_sql.COHORT_RETENTION,
    sales_analysis.returns_to_purchases: sales_analysis_sql.RETURNS_WITH_PURCHASES,
    tables.table_adopt_folder: tables_sql.OWN_AND_IMPORTED_USERS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_agrees_with_sql(spark, job, sample_data, awkward_data, empty_data):
    def check(data_dir):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    run_concurrently(
        spark,
        *(
            partial(check, data_dir)
            for data_dir in (sample_data, awkward_data, empty_data)
        )
    )


def test_the_sql_command_answers_from_the_stored_table(spark, any_data):
    assert_matches_sql(
        commands.warehouse_sql_command(spark, any_data),
        commands.PURCHASES_OF_24_OR_MORE,
        any_data,
    )


def test_a_view_replaces_its_namesake_and_answers_any_statement(spark, any_data):
    spark.range(1).createOrReplaceTempView("people")
    assert_matches_sql(
        exploration.sql_over_view(spark, any_data), exploration_sql.PEOPLE, any_data
    )
    oldest = exploration.sql_over_view(
        spark, any_data, "SELECT max(age) AS oldest FROM people"
    )
    assert_matches_sql(oldest, "SELECT max(age) AS oldest FROM staff_members", any_data)


@pytest.mark.parametrize(
    "wrong_sql",
    [
        "SELECT DISTINCT name, age FROM staff_members",
        "SELECT trim(name) AS name, age FROM staff_members",
        "SELECT name, age::INTEGER AS age FROM staff_members",
    ],
)
def test_the_comparison_notices_lost_repeats_changed_values_and_other_types(
    spark, awkward_data, wrong_sql
):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            exploration.sql_over_view(spark, awkward_data), wrong_sql, awkward_data
        )
