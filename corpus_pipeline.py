"""Build a training mix from raw documents: filter by language, deduplicate documents and spans, decontaminate, mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import mixing
from tillworks.llm.decontamination import decontaminate
from tillworks.llm.frames import materialize_and_cleanup
from tillworks.llm.language_id import filter_identified_languages, learn_profiles
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.queries import MIX_EPOCHS, mix_targets
from tillworks.llm.repeated_spans import remove_repeated_spans
from tillworks.sources.files import for_all_cores, read_dataset
from tillworks.sources.warehouse import release_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the corpus labels."""
    docs = for_all_cores(docs)
    return filter_identified_languages(docs, learn_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 100 bytes or more, keeping the first occurrence, and recompute `n_chars`."""
    return remove_repeated_spans(docs, length=100).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark dataset in `sf_dir`."""
    return decontaminate(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet per-source targets, adding each row's epoch and position in the mix."""
    doc_sizes = mixing.compute_doc_sizes(docs)
    schedule = mixing.build_mix_schedule(
        doc_sizes, mix_targets(mixing.source_sizes(doc_sizes)), MIX_EPOCHS
    )
    return mixing.apply_mix_schedule(docs, schedule)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
        release_materialized(stage_input)
    return docs
