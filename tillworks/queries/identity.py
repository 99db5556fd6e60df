"""Identity resolution between consumer and partner records, and related data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.identity import (
    clusters,
    coverage,
    crosswalks,
    matching,
    quality,
    records,
    similarity,
)
from tillworks.identity.keys import RULES
from tillworks.identity.matching import Matcher
from tillworks.plans.identity_resolution import resolve
from tillworks.queries.inputs import party_paths, read_parties, read_records
from tillworks.sources.files import export, for_all_cores, read_dataset, write_folder
from tillworks.sources.warehouse import Warehouse


def unpivot_identifiers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpivot consumers into typed identifiers, with emails hashed, and export them as CSV."""
    consumers = for_all_cores(read_dataset(spark, data_dir, "consumer_identities"))
    return _export_csv(
        records.explode_identifiers(consumers), warehouse, "consumer_identifiers"
    )


def flatten_identity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the partners' JSON name and address into columns and export the result as CSV."""
    partners = for_all_cores(read_dataset(spark, data_dir, "partner_identities"))
    return _export_csv(records.flatten(partners), warehouse, "flat_partners")


def standardize_identities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Standardize partner records for matching and export them as CSV."""
    partners = for_all_cores(read_dataset(spark, data_dir, "partner_identities"))
    return _export_csv(
        records.standard_partners(partners), warehouse, "standard_partners"
    )


def match_address(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find record pairs that match on street and either town or zip, and export them as CSV."""
    return _export_csv(
        _compute_record_matches(spark, data_dir, "address"),
        warehouse,
        "address_matches",
    )


def match_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs with the same email. Each party's emails are hashed before the join."""
    return _compute_record_matches(spark, data_dir, "email")


def match_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs with the same first and last name."""
    return _compute_record_matches(spark, data_dir, "name")


def match_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs where the partner's standardized phone number contains the consumer's."""
    return _compute_record_matches(spark, data_dir, "phone")


def union_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record pair and matching rule, evaluating all four rules in one pass."""
    return _compute_record_matches(spark, data_dir, *RULES)


def match_detail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export one CSV row per matched id pair, with the rules that matched."""
    counts = matching.rule_counts(Matcher.of(*read_parties(spark, data_dir)).hits())
    return _export_csv(matching.match_detail(counts), warehouse, "match_detail")


def resolve_identities(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: Sequence[str] = ("address",),
) -> DataFrame:
    """Count each party's matched ids (by address by default), writing every stage as CSV."""
    output_folder = (warehouse or Warehouse.fresh(spark, "resolution")).path(
        "resolution"
    )
    return resolve(spark, *party_paths(data_dir), output_folder, rules)


def resolve_identities_all_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run `resolve_identities` on email, name, address and phone, reporting results per rule combination."""
    return resolve_identities(spark, data_dir, warehouse, RULES)


def resolve_identities_symmetric(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the match detail with both parties standardized the same way, exporting it and its summary as CSV."""
    warehouse = warehouse or Warehouse.fresh(spark, "symmetric")
    counts = matching.rule_counts(
        Matcher.of(*read_parties(spark, data_dir), symmetric=True).hits()
    )
    detail = _export_csv(matching.match_detail(counts), warehouse, "symmetric_detail")
    _export_csv(matching.match_summary(detail), warehouse, "symmetric_summary")
    return detail


def match_within_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: consumer ids that match other consumer ids."""
    return matching.find_duplicate_accounts(
        read_dataset(spark, data_dir, "consumer_identities")
    )


def best_partner_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a crosswalk table that maps each matched consumer to its best-matching partner id."""
    return _save_as_table(
        crosswalks.select_best_partners(Matcher.of(*read_parties(spark, data_dir))),
        warehouse,
        "crosswalk",
    )


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-to-one crosswalk, preferring pairs that match on more rules."""
    return crosswalks.one_to_one(Matcher.of(*read_parties(spark, data_dir)))


def match_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of consumers with a partner match, per state."""
    consumers, partners = read_parties(spark, data_dir)
    return coverage.match_rates(consumers, Matcher.of(consumers, partners))


def unmatched_identities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export ids not matched by any rule as CSV, partitioned by party."""
    consumers, partners = read_parties(spark, data_dir)
    unmatched = coverage.unmatched_ids(
        consumers, partners, Matcher.of(consumers, partners)
    )
    return _export_csv(unmatched, warehouse, "unmatched_ids", ["party"])


def match_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the manual review labels."""
    reviews = read_dataset(spark, data_dir, "match_reviews")
    return coverage.rule_accuracy(reviews, Matcher.of(*read_parties(spark, data_dir)))


def signup_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the record pairs per rule for point-of-sale sign-ups, to preview the fan-out from placeholder values."""
    signups = (
        read_dataset(spark, data_dir, f"{party}_signups") for party in records.PARTIES
    )
    return coverage.count_match_pairs(Matcher.of(*signups))


def identifier_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count malformed, missing and usable values per party and field. Quarantine records with malformed JSON."""
    all_records = read_records(spark, data_dir)
    quarantine_path = (warehouse or Warehouse.fresh(spark, "quality")).path(
        "quarantined_identities"
    )
    write_folder(quality.malformed_records(all_records), quarantine_path, "parquet")
    return quality.field_quality(all_records)


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phones shared by multiple ids, such as placeholder values, which inflate match counts."""
    return quality.shared_contacts(read_records(spark, data_dir))


def identity_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each party's ids per household, keyed by standardized street and zip."""
    return quality.count_ids_by_household(read_records(spark, data_dir))


def approx_party_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate how many emails and phones the parties share, using compact stored sketches."""
    folder = (warehouse or Warehouse.fresh(spark, "overlap")).path("contact_sketches")
    sketches = export(
        quality.contact_sketches(read_records(spark, data_dir)), folder, "parquet"
    )
    return quality.estimated_overlap(sketches)


def match_name_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs in the same zip whose full names have an edit distance of at most two."""
    return similarity.fuzzy_name_matches(read_records(spark, data_dir))


def approx_similar_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs with a near-duplicate name and address, even if no field matches exactly."""
    return similarity.similar_records(read_records(spark, data_dir))


def identity_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a table that assigns the same cluster id to all ids connected through emails or phones."""
    return _save_as_table(
        clusters.assign_clusters(read_records(spark, data_dir)),
        warehouse,
        "identity_clusters",
    )


def golden_identities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a table with one golden record per cluster of connected ids."""
    all_records = read_records(spark, data_dir)
    golden_records = clusters.build_golden_records(
        all_records, clusters.assign_clusters(all_records)
    )
    return _save_as_table(golden_records, warehouse, "golden_identities")


def _compute_record_matches(
    spark: SparkSession, data_dir: str, *rules: str
) -> DataFrame:
    return matching.record_matches(
        Matcher.of(*read_parties(spark, data_dir), rules).hits()
    )


def _export_csv(
    rows: DataFrame,
    warehouse: Warehouse | None,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    return export(
        rows,
        (warehouse or Warehouse.fresh(rows.sparkSession, name)).path(name),
        "csv",
        partition_by,
    )


def _save_as_table(
    rows: DataFrame, warehouse: Warehouse | None, name: str
) -> DataFrame:
    table = (warehouse or Warehouse.fresh(rows.sparkSession, name)).table(name)
    table.overwrite(rows)
    return table.read()
