"""Match rules expressed as equi-join keys.

- email: the email hashes are equal.
- name: first and last name are equal.
- phone: the partner's phone contains the consumer's.
- address: the partner's street contains the consumer's, and their city and state, or their zips, are equal.

A key consists of a rule, a `scope` that must match exactly and a `value` that must match exactly or as a substring.
Empty and null values produce no key. A key row also has the record's `id`, its record count (`copies`) and, for zip
keys, its `town`, which prevents double-counting a pair that matches on both town and zip.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining
from tillworks.functions.identifiers import hash_email, clean_email
from tillworks.identity.records import flatten, standardize
from tillworks.operators.bloom import BloomFilter
from tillworks.operators.containment import NeedleIndex
from tillworks.sources.literals import literal_table

# The record column that each rule reads. Rules are in alphabetical order, as reports list them.
RULE_COLUMNS = {
    "address": "address",
    "email": "email",
    "name": "name",
    "phone": "phone_number",
}
RULES = tuple(RULE_COLUMNS)
# The highest-cardinality column comes first so that sorts benefit from cheap prefix comparisons.
JOIN_KEY = ["value", "scope", "match_type"]
KEY_SCHEMA = "id string, copies bigint, match_type string, scope string, value string, town string"

_CONTAINMENT_RULES = ["address", "phone"]


def standard_keys(records: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """Fully standardize the records and build their match keys. Partner keys are always built this way."""
    return _keys(
        standardize(flatten(_deduplicate_records(records, rules), "copies")), rules
    )


def raw_keys(records: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """Build match keys from raw consumer records, only lowercasing the JSON and removing spaces from streets.

    A street or phone with a character that standardization removes can never be a substring of a standardized
    value, so it produces no key.
    """
    lowercased = _deduplicate_records(records, rules).withColumns(
        {name: F.lower(name) for name in ("name", "address")}
    )
    street = F.replace("address1", F.lit(" "))
    phone = F.col("cell_phone")
    fields = {
        "email": hash_email("email"),
        "address1": F.when(~street.rlike("[^a-z0-9]"), street),
        "cell_phone": F.when(~phone.rlike("[^0-9]"), phone),
    }
    return _keys(flatten(lowercased, "copies").withColumns(fields), rules)


def index_consumers(consumer_keys: DataFrame) -> NeedleIndex:
    """Index consumer streets and phones for substring search in partner values. Other keys are only counted."""
    patterns = consumer_keys.withColumn(
        "value", F.when(_is_containment_rule(), F.col("value"))
    )
    return NeedleIndex.of(patterns, ["match_type", "scope"], "value")


def build_probe_keys(
    partner_keys: DataFrame, index: NeedleIndex, rules: Sequence[str] = RULES
) -> DataFrame:
    """Convert partner keys to probe keys, which equal a consumer key if and only if the rule fires."""
    if not set(rules) & set(_CONTAINMENT_RULES):
        return partner_keys
    substrings = index.candidates(partner_keys.where(_is_containment_rule()))
    return partner_keys.where(~_is_containment_rule()).unionByName(substrings)


def prefilter_partner_keys(
    partner_keys: DataFrame, consumer_keys: DataFrame, key_counts: Counter | None = None
) -> DataFrame:
    """Keep the partner keys that may match a consumer: equal keys, and streets in a consumer's town or zip.

    A Bloom filter drops nearly all others without a shuffle. Phones have no scope to filter on, so all are kept.
    Passing `key_counts`, the number of consumer keys per rule, avoids an extra pass to count them.
    """
    filter_key = F.xxhash64(
        "match_type", "scope", F.when(~_is_containment_rule(), F.col("value"))
    )
    # All phones share a filter key, so one sentinel row keeps them in the same pass as the other partner keys.
    phone_sentinel = literal_table(
        consumer_keys.sparkSession, [("", "", "phone")], JOIN_KEY
    )
    build_side = (
        consumer_keys.where(F.col("match_type") != "phone")
        .select(*JOIN_KEY)
        .union(phone_sentinel)
    )
    count = None if key_counts is None else key_counts.total() - key_counts["phone"]
    return BloomFilter.of(build_side, filter_key, count=count).sift(
        partner_keys, filter_key
    )


def _is_containment_rule() -> Column:
    return F.col("match_type").isin(_CONTAINMENT_RULES)


def _deduplicate_records(records: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Deduplicate on `id` and the columns used by `rules`, counting rows in `copies`. Other columns are not read."""
    if not rules or not set(rules) <= set(RULES):
        raise ValueError(f"rules must be one or more of {RULES}, not {tuple(rules)}")
    used_cols = [column for rule, column in RULE_COLUMNS.items() if rule in rules]
    null_cols = {
        column: F.lit(None).cast("string")
        for column in RULE_COLUMNS.values()
        if column not in used_cols
    }
    deduplicated = records.groupBy("id", *used_cols).agg(F.count("*").alias("copies"))
    return deduplicated.withColumns(null_cols).withColumn("email", clean_email("email"))


def _keys(flattened: DataFrame, rules: Sequence[str]) -> DataFrame:
    # The length prefix makes the city/state boundary unambiguous and prevents collisions with zip scopes.
    town = "CASE WHEN city != '' AND state != '' THEN concat(length(city), ':', city, state) END"
    zip_code = "CASE WHEN zip != '' THEN concat('zip:', zip) END"
    # One (rule, scope, value, town) tuple per key.
    definitions = [
        ("address", town, "address1", "NULL"),
        ("address", zip_code, "address1", town),
        ("email", "''", "email", "NULL"),
        ("name", "nullif(first_name, '')", "last_name", "NULL"),
        ("phone", "''", "cell_phone", "NULL"),
    ]
    key_structs = ", ".join(
        f"named_struct('match_type', '{rule}', 'scope', {scope}, 'value', {value}, 'town', string({key_town}))"
        for rule, scope, value, key_town in definitions
        if rule in rules
    )
    return (
        flattened.select(prevent_inlining(F.struct("*")).alias("record"))
        .select("record.*")
        .selectExpr("account_id AS id", "copies", f"inline(array({key_structs}))")
        .where("scope IS NOT NULL AND value != ''")
    )
