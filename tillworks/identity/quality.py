"""Profile both parties' identifiers before matching: missing values, placeholders, households and overlap."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining, null_if_empty
from tillworks.functions.identifiers import (
    alphanumeric,
    fold,
    standard_zip,
    clean_email,
    clean_phone,
)
from tillworks.identity.records import JSON_FIELDS, PARTIES, with_json_fields
from tillworks.sources.literals import literal_table

CONTACT_TYPES = ("email", "phone")


def extract_contacts(records: DataFrame) -> DataFrame:
    """The usable emails, hashed, and standard phones of `both_parties`, as (party, id, id_type, id_value)."""
    values = F.struct(
        F.sha2(clean_email("email"), 256).alias("email"),
        clean_phone("phone_number").alias("phone"),
    )
    return (
        records.select("party", "id", prevent_inlining(values).alias("values"))
        .select("party", "id", "values.*")
        .unpivot(["party", "id"], list(CONTACT_TYPES), "id_type", "id_value")
        .where(F.col("id_value").isNotNull())
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the records whose name or address is non-null but not a JSON object."""
    return (
        with_json_fields(records)
        .where(reduce(or_, map(_is_malformed, JSON_FIELDS)))
        .select(*records.columns)
    )


def field_quality(records: DataFrame) -> DataFrame:
    """Count malformed, missing, present and distinct values per party and field."""
    malformed_checks = {"email": F.lit(False), "phone_number": F.lit(False)}
    malformed_checks |= {
        field: _is_malformed(column)
        for column, fields in JSON_FIELDS.items()
        for field in fields
    }
    field_structs = (
        F.struct(
            F.lit(field).alias("field_name"),
            check.alias("broken"),
            null_if_empty(fold(field)).alias("value"),
        )
        for field, check in malformed_checks.items()
    )
    is_present = F.col("value").isNotNull()
    field_counts = (
        with_json_fields(records)
        .select("party", F.inline(F.array(*field_structs)))
        .groupBy("party", "field_name", "broken", "value")
        .count()
        .groupBy("party", "field_name")
        .agg(
            F.sum(F.when(F.col("broken"), F.col("count"))).alias("malformed"),
            F.sum(F.when(~F.col("broken") & ~is_present, F.col("count"))).alias(
                "missing"
            ),
            F.sum(F.when(is_present, F.col("count"))).alias("present"),
            F.count("value").alias("distinct_values"),
        )
    )
    party_fields = [(party, field) for party in PARTIES for field in malformed_checks]
    report = literal_table(
        records.sparkSession, party_fields, "party string, field_name string"
    )
    return report.join(field_counts, ["party", "field_name"], "left").fillna(0)


def shared_contacts(records: DataFrame) -> DataFrame:
    """Return emails and phones shared by multiple ids of one party, with the number of id pairs each would match."""
    id_counts = _count_ids(extract_contacts(records), ["id_type", "id_value"])
    shared = id_counts.where(F.greatest("consumer_ids", "partner_ids") >= 2)
    return shared.withColumn("id_pairs", F.col("consumer_ids") * F.col("partner_ids"))


def count_ids_by_household(records: DataFrame) -> DataFrame:
    """Count each party's distinct ids per standardized street and zip."""
    standardized_cols = {
        "address1": alphanumeric("address1"),
        "zip": standard_zip("zip"),
    }
    addresses = with_json_fields(records, ["address"]).withColumns(standardized_cols)
    return _count_ids(
        addresses.where("address1 != '' AND zip != ''"), ["address1", "zip"]
    )


def contact_sketches(records: DataFrame, precision: int = 16) -> DataFrame:
    """Build theta sketches of each party's emails and phones: at most 2^precision hashes, 0.4% error by default."""
    return (
        extract_contacts(records)
        .groupBy("party", "id_type")
        .agg(F.theta_sketch_agg("id_value", precision).alias("sketch"))
    )


def estimated_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate distinct email and phone counts per party and in common, using only the `contact_sketches` output."""
    pivoted = sketches.groupBy("id_type").agg(
        *(
            F.max(F.when(F.col("party") == party, F.col("sketch"))).alias(party)
            for party in PARTIES
        )
    )
    estimates = pivoted.select(
        "id_type",
        F.theta_sketch_estimate("consumer").alias("consumer_values"),
        F.theta_sketch_estimate("partner").alias("partner_values"),
        F.theta_sketch_estimate(F.theta_intersection("consumer", "partner")).alias(
            "shared_values"
        ),
    )
    return (
        literal_table(
            sketches.sparkSession, [(name,) for name in CONTACT_TYPES], "id_type string"
        )
        .join(estimates, "id_type", "left")
        .fillna(0)
        .withColumn(
            "shared_values",
            F.least("shared_values", "consumer_values", "partner_values"),
        )
    )


def _is_malformed(column: str) -> Column:
    return F.col(column).isNotNull() & F.col(f"{column}_object").isNull()


def _count_ids(df: DataFrame, keys: list[str]) -> DataFrame:
    counts = (
        F.count_if(F.col("party") == party).alias(f"{party}_ids") for party in PARTIES
    )
    return df.select(*keys, "party", "id").distinct().groupBy(*keys).agg(*counts)
