"""Personal records: (id, phone_number, name, address, email), with name and address as JSON strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import identifiers
from tillworks.functions.columns import prevent_inlining

RECORD_SCHEMA = (
    "id string, phone_number string, name string, address string, email string"
)
JSON_FIELDS = {
    "name": ("first_name", "last_name"),
    "address": ("address1", "city", "state", "zip"),
}
PARTIES = ("consumer", "partner")

_STANDARDIZERS = {
    "email": identifiers.hash_email,
    "first_name": identifiers.standard_first_name,
    "last_name": identifiers.standard_last_name,
    "address1": identifiers.alphanumeric,
    "city": identifiers.fold,
    "state": identifiers.fold,
    "zip": identifiers.standard_zip,
    "cell_phone": identifiers.standard_phone,
}


def union_parties(consumers: DataFrame, partners: DataFrame) -> DataFrame:
    """Union consumer and partner records, adding a leading `party` column that identifies the source."""
    consumer_label, partner_label = (F.lit(party).alias("party") for party in PARTIES)
    return consumers.select(consumer_label, "*").unionByName(
        partners.select(partner_label, "*")
    )


def split_parties(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `union_parties` into consumer and partner DataFrames."""
    consumers, partners = (
        df.where(F.col("party") == party).drop("party") for party in PARTIES
    )
    return consumers, partners


def with_json_fields(
    records: DataFrame, columns: Sequence[str] = tuple(JSON_FIELDS)
) -> DataFrame:
    """Add the fields of the JSON columns as strings, null where a field is missing or the JSON is malformed.

    Also adds `<column>_object`, which is null unless the column contains a JSON object.
    """
    for column in columns:
        parsed = prevent_inlining(
            identifiers.parse_json_fields(column, JSON_FIELDS[column])
        )
        records = records.withColumn(f"{column}_object", parsed).select(
            "*", f"{column}_object.*"
        )
    return records


def flatten(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten records into top-level columns with unchanged values, followed by `passthrough_cols`."""
    return with_json_fields(records).select(
        F.col("id").alias("account_id"),
        "email",
        *JSON_FIELDS["name"],
        *JSON_FIELDS["address"],
        F.col("phone_number").alias("cell_phone"),
        *passthrough_cols,
    )


def standardize(flattened: DataFrame) -> DataFrame:
    """Hash the email and standardize the other fields of flattened records."""
    return flattened.withColumns(
        {name: standardizer(name) for name, standardizer in _STANDARDIZERS.items()}
    )


def standard_partners(partners: DataFrame) -> DataFrame:
    """Flatten and standardize partner records, renaming the id to `partner_id`."""
    return standardize(flatten(partners)).withColumnRenamed("account_id", "partner_id")


def explode_identifiers(consumers: DataFrame) -> DataFrame:
    """Four rows (omni_id, id_type, id_value) per consumer record, null values included, from one scan."""
    values = consumers.select(
        F.col("id").alias("omni_id"),
        identifiers.hash_email("email").alias("email"),
        F.lower("name").alias("name"),
        F.lower("address").alias("address"),
        F.col("phone_number").alias("phone"),
    )
    return values.unpivot("omni_id", None, "id_type", "id_value")
