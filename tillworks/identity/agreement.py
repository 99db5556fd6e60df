"""Build features for the match models by comparing the attributes of ID pairs across all their records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import null_if_empty
from tillworks.functions.identifiers import (
    alphanumeric,
    fold,
    standard_phone,
    standard_zip,
)
from tillworks.identity.matching import ID_PAIR
from tillworks.identity.records import split_parties, with_json_fields
from tillworks.operators.overlap import find_shared_tokens
from tillworks.operators.skew import fan_out_join, join_aggregate
from tillworks.sources.warehouse import materialize

AGREES, UNKNOWN, DIFFERS = 1, 0, -1

# One base attribute per identifier, plus coarser variants that tolerate typos, initials and swapped names.
BASE_ATTRIBUTES = ("email", "phone", "first_name", "last_name", "street", "zip")
COARSE_ATTRIBUTES = (
    "mailbox",
    "first_sound",
    "first_initial",
    "last_sound",
    "either_order",
    "house",
    "city",
)


def extract_id_attributes(
    records_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Unpivot the output of `union_parties` into (party, id, trait, value) rows.

    `trait` is an index into `attributes`, and `value` is the hashed attribute value.
    """
    exprs = _attribute_expressions()
    return materialize(
        _hash_attributes(records_df, [exprs[name] for name in attributes])
    )


def generate_candidate_pairs(
    records_df: DataFrame, blocking_rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the distinct ID pairs whose records match on every attribute of at least one blocking rule.

    `records_df` is the output of `union_parties`.
    """
    exprs = _attribute_expressions()
    blocking_keys = [
        F.concat(
            *(F.concat(null_if_empty(exprs[name]), F.lit("\x1f")) for name in rule)
        )
        for rule in blocking_rules
    ]
    consumers_df, partners_df = _split_by_party(
        materialize(_hash_attributes(records_df, blocking_keys).distinct())
    )
    return (
        fan_out_join(consumers_df, partners_df, ["value", "trait"])
        .select(*ID_PAIR)
        .distinct()
    )


def with_agreement(
    pairs_df: DataFrame, attributes_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add one agreement column per attribute to the ID pairs, using the output of `extract_id_attributes`.

    Each column is AGREES if the two IDs share a value, UNKNOWN if either has no value, and DIFFERS otherwise.
    """
    consumers_df, partners_df = _split_by_party(attributes_df)
    shared_df = find_shared_tokens(
        pairs_df.select(*ID_PAIR), consumers_df, partners_df, ["trait", "value"]
    )
    comparison_df = pairs_df
    for name, df in {
        "_ours": consumers_df,
        "_theirs": partners_df,
        "_both": shared_df,
    }.items():
        join_keys = [key for key in ID_PAIR if key in df.columns]
        bitmask_df = df.groupBy(*join_keys).agg(
            F.expr("bit_or(shiftleft(1, trait))").alias(name)
        )
        comparison_df = join_aggregate(comparison_df, bitmask_df, join_keys, "left")
    agreement_exprs = (
        f"CASE WHEN getbit(_both, {index}) = 1 THEN {AGREES} "
        f"WHEN getbit(_ours & _theirs, {index}) = 1 THEN {DIFFERS} ELSE {UNKNOWN} END AS {name}"
        for index, name in enumerate(attributes)
    )
    return comparison_df.selectExpr(*pairs_df.columns, *agreement_exprs)


def _hash_attributes(records_df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    return (
        with_json_fields(records_df.distinct())
        .withColumns(
            {name: _normalize_name(name) for name in ("first_name", "last_name")}
        )
        .select("party", "id", F.posexplode(F.array(*exprs)).alias("trait", "value"))
        .where("value != ''")
        .withColumn("value", F.xxhash64("value"))
    )


def _split_by_party(attributes_df: DataFrame) -> list[DataFrame]:
    return [
        df.withColumnRenamed("id", name)
        for df, name in zip(split_parties(attributes_df), ID_PAIR, strict=True)
    ]


def _normalize_name(col_name: str) -> Column:
    return F.regexp_replace(F.lower(col_name), r"\P{L}", "")


def _attribute_expressions() -> dict[str, Column]:
    return {
        "email": fold("email"),
        "phone": F.right(standard_phone("phone_number"), F.lit(10)),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "street": alphanumeric("address1"),
        "zip": standard_zip("zip"),
        "mailbox": F.substring_index(fold("email"), "@", 1),
        "first_sound": F.soundex("first_name"),
        "first_initial": F.substring("first_name", 1, 1),
        "last_sound": F.soundex("last_name"),
        "either_order": F.concat(
            F.least("first_name", "last_name"), F.greatest("first_name", "last_name")
        ),
        "house": F.regexp_extract("address1", "[0-9]+", 0),
        "city": fold("city"),
    }
