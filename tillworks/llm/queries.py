"""Queries that run each corpus operator with production settings on the datasets in a data directory."""

from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import mixing
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.language_id import learn_profiles, with_language
from tillworks.llm.lm_scoring import score_documents
from tillworks.llm.near_duplicates import cluster_near_duplicates
from tillworks.llm.quality import score_quality, train_classifier, url_host, url_section
from tillworks.llm.repeated_spans import find_repeated_spans, with_spans_removed
from tillworks.llm.token_counts import with_token_counts
from tillworks.llm.top_k_search import quantize, top_k
from tillworks.llm.toxicity import train_toxicity, with_toxicity
from tillworks.llm.vocabulary import Vocabulary
from tillworks.sources.files import for_all_cores, read_dataset
from tillworks.sources.literals import lookup_table

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Training mix: weights are assigned round-robin to sources sorted by name. The budget is a multiple of the corpus size.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = Fraction(3, 2)
MIX_EPOCHS = 2

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?</\1>|<[^<>]*>"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by quantized inner product, excluding itself."""
    vectors = quantize(read_dataset(spark, data_dir, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and most similar item."""
    matches = find_contamination(
        _read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )
    match_summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return (
        read_dataset(spark, data_dir, "documents")
        .select("doc_id")
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "item_id",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels.

    Documents have no URL, so their source is used as the host and their language as the path.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    classifier = train_classifier(
        docs, read_dataset(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_quality(docs, classifier, host="source", path="lang")
    return scored.withColumns({"kept": F.col("score") >= 0.5, "held_out": held_out})


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its markup-stripped text and its URL's host and first directory."""
    classifier = train_classifier(
        _read_documents(spark, data_dir), read_dataset(spark, data_dir, "labels")
    )
    pages = for_all_cores(read_dataset(spark, data_dir, "pages")).select(
        F.col("page_id").alias("doc_id"),
        "url",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
    )
    scored = score_quality(
        pages, classifier, host=url_host("url"), path=url_section("url")
    )
    return scored.withColumnRenamed("doc_id", "page_id").withColumn(
        "kept", F.col("score") >= 0.5
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences, holding out 20% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_dataset(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir), threshold=0.85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    return with_token_counts(
        _read_documents(spark, data_dir), Vocabulary.load(TOKENIZER)
    ).select(
        "doc_id",
        _byte_count(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    doc_sizes = mixing.compute_doc_sizes(_read_documents(spark, data_dir))
    source_sizes = mixing.source_sizes(doc_sizes)
    targets = mix_targets(source_sizes)
    contributions = (
        mixing.build_mix_schedule(doc_sizes, targets, MIX_EPOCHS)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    sources = lookup_table(
        spark,
        [(name, size, float(targets[name])) for name, size in source_sizes.items()],
        "name string, source_size long, target double",
    )
    return (
        doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .join(contributions, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 100 bytes and return per-document removal counts and a hash of the rest."""
    docs = _read_documents(spark, data_dir)
    return with_spans_removed(docs, find_repeated_spans(docs, length=100)).select(
        "doc_id",
        _byte_count(),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword model adapted to 80% of the documents."""
    held_out = _in_fold(1, of=5)
    scored = score_documents(
        _read_documents(spark, data_dir), Vocabulary.load(TOKENIZER), training=~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = with_language(docs, learn_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mix_targets(
    source_sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, Fraction]:
    """Compute each source's target word count in the training mix."""
    weights = dict(zip(source_sizes, cycle(MIX_WEIGHTS)))
    return mixing.allocate_budget(
        source_sizes, weights, MIX_BUDGET * sum(source_sizes.values()), MIX_EPOCHS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return for_all_cores(read_dataset(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _byte_count() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
