"""Synthetic data generators for test runs at any scale.

Every value is derived from a hash of the seed and row number, so the output is deterministic regardless of
partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Category and section values for each variant. Entries are sampled uniformly, so repeats add weight.
USER_VARIANTS = {
    "uniform": (
        ["category_1", "category_2"],
        [f"section_{number}" for number in range(1, 6)],
    ),
    "skewed": (
        ["cat_1"] * 5 + ["cat_2", None],
        [f"section_{number}" for number in range(1, 4)],
    ),
}

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_STREET_SUFFIXES = ["Street", "Road", "Lane", "Avenue", "Court", "Place"]
_TOWN_SUFFIXES = ["ford", "wick", "dale", "port", "stead"]
_EMAIL_DOMAINS = ["example.com", "example.org", "mail.example", "post.test"]
_PHONE_FORMATS = [
    "%d%d%04d",
    "%d%d%04d",
    "%d-%d-%04d",
    "(%d)%d-%04d",
    "%d.%d.%04d",
    "+1-%d-%d-%04d",
]
_PERSONS_PER_TOWN = 200
_STATES = 50


def integer_sequence(spark: SparkSession, count: int, factor: int = 10) -> DataFrame:
    """Generate ids from 0 to `count` - 1, with `id * factor` in the column `idby<factor>`."""
    return spark.range(count).withColumn(f"idby{factor}", F.col("id") * factor)


def synthetic_users(
    spark: SparkSession, count: int, variant: str = "uniform", seed: int = 0
) -> DataFrame:
    """Generate users with a category and section sampled independently from `USER_VARIANTS`."""
    categories, sections = USER_VARIANTS[variant]
    sampler = _SeededSampler(F.col("id"), f"{seed}/{variant}")
    return spark.range(count).select(
        "id",
        F.concat(F.lit("name_"), "id").alias("name"),
        F.concat(F.lit("name_"), "id", F.lit("@email.example")).alias("email"),
        sampler.choice("category", categories).alias("category"),
        sampler.choice("section", sections).alias("section"),
    )


def synthetic_identities(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate fake personal records in the identity matching schema. The number of towns scales with `count`."""
    person = _SeededSampler(F.col("id"), f"{seed}/person")
    town = _SeededSampler(
        person.below("town", 1 + count // _PERSONS_PER_TOWN), f"{seed}/town"
    )
    state = _SeededSampler(town.below("state", _STATES), f"{seed}/state")
    street_parts = [
        1 + person.below("house", 9999),
        person.word("street", 2),
        person.choice("kind", _STREET_SUFFIXES),
    ]
    phone_parts = [
        200 + person.below("area", 800),
        200 + person.below("exchange", 800),
        person.below("line", 10**4),
    ]
    fields = {
        "first_name": person.word("first", 2),
        "last_name": person.word("last", 4),
        "address1": F.concat_ws(" ", *street_parts),
        "city": F.concat(town.word("name", 3), town.choice("ending", _TOWN_SUFFIXES)),
        "state": state.word("name", 4),
        "zip": F.format_string("%05d", town.below("zip", 10**5)),
    }
    email_local_part = F.lower(F.concat_ws(".", "first_name", "last_name", "id"))
    return (
        spark.range(count)
        .withColumns(fields)
        .select(
            F.format_string("%07x", person.below("id", 16**7)).alias("id"),
            F.printf(person.choice("layout", _PHONE_FORMATS), *phone_parts).alias(
                "phone_number"
            ),
            F.to_json(F.struct("first_name", "last_name")).alias("name"),
            F.to_json(F.struct("address1", "city", "state", "zip")).alias("address"),
            F.concat_ws(
                "@", email_local_part, person.choice("domain", _EMAIL_DOMAINS)
            ).alias("email"),
        )
    )


class _SeededSampler:
    """Deterministic hash-based sampler keyed on a column. Samples with different labels are independent."""

    def __init__(self, key_col: Column, seed: str):
        self._subject = key_col
        self._seed = seed

    def below(self, label: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(self._subject, F.lit(f"{self._seed}/{label}")),
            F.lit(upper_bound),
        ).cast("int")

    def choice(self, label: str, values: Sequence[str | None]) -> Column:
        return F.get(F.lit(list(values)), self.below(label, len(values)))

    def word(self, label: str, num_syllables: int) -> Column:
        letters = F.lit("".join(_SYLLABLES))
        start_positions = (
            1 + 2 * self.below(f"{label}{i}", len(_SYLLABLES))
            for i in range(num_syllables)
        )
        return F.initcap(
            F.concat(*(F.substring(letters, start, 2) for start in start_positions))
        )
