"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.literals import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!",
    "a b c\x0bd\x1ce",
    "İSTANBUL Éé 日本語 🙂\x00",
    "a" * 3000,
]
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    score n_tokens size start end rank key words hashes label weight position epoch spans kept row count training
    word host path item_id suspect origin bytes lang_pred offending sketch
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a (doc_id, text) DataFrame. IDs are the dict keys or the zero-based list indices."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return literal_table(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Duplicate every row and add a third copy with a null `doc_id`."""
    return docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))


def random_text(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
