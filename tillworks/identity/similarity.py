"""Fuzzy matching of names by edit distance and of records by Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.identifiers import alphanumeric, fold, standard_zip
from tillworks.identity.matching import ID_PAIR
from tillworks.identity.records import split_parties, with_json_fields
from tillworks.operators.edit_distance import edit_distance_join
from tillworks.operators.minhash import jaccard_similarity_join
from tillworks.operators.skew import fan_out_join
from tillworks.sources.warehouse import materialize


def fuzzy_name_matches(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all id pairs with records in the same zip whose full names are within `max_edits` edits.

    `records` is the output of `union_parties`.
    """
    full_name = F.concat_ws(" ", fold("first_name"), fold("last_name"))
    names = _filter_non_blank(records, "first_name", "last_name", "zip").select(
        "party", "id", standard_zip("zip").alias("scope"), full_name.alias("text")
    )
    consumers, partners = split_parties(materialize(names.distinct()))
    pairs = _expand_to_id_pairs(
        edit_distance_join(consumers, partners, max_edits), consumers, partners, "scope"
    )
    return pairs.groupBy(*ID_PAIR).agg(F.min("edits").alias("edit_distance"))


def similar_records(records: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return id pairs whose concatenated name, street and city have trigram Jaccard similarity >= `threshold`.

    The search is approximate and may miss a few pairs.
    """
    fields = ("first_name", "last_name", "address1", "city")
    texts = _filter_non_blank(records, *fields).select(
        "party", "id", alphanumeric(F.concat(*fields)).alias("text")
    )
    consumers, partners = split_parties(
        materialize(texts.distinct()).where(F.length("text") >= 3)
    )
    pairs = _expand_to_id_pairs(
        jaccard_similarity_join(consumers, partners, threshold), consumers, partners
    )
    return pairs.groupBy(*ID_PAIR).agg(F.max("similarity").alias("similarity"))


def _filter_non_blank(records: DataFrame, *fields: str) -> DataFrame:
    return with_json_fields(records).where(
        " AND ".join(f"trim({field}) != ''" for field in fields)
    )


def _expand_to_id_pairs(
    text_pairs: DataFrame, consumers: DataFrame, partners: DataFrame, *scope_cols: str
) -> DataFrame:
    """Join text pairs, each compared only once, back to their consumer and partner ids."""
    consumers = consumers.withColumnsRenamed({"id": "omni_id", "text": "left_text"})
    partners = partners.withColumnsRenamed({"id": "partner_id", "text": "right_text"})
    # Materialize to avoid recomputing the similarity search, since the join reads each side several times.
    partner_matches = materialize(
        text_pairs.join(partners, [*scope_cols, "right_text"]).drop("right_text")
    )
    return fan_out_join(consumers, partner_matches, [*scope_cols, "left_text"])
