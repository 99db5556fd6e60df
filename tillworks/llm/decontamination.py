"""Benchmark decontamination using SimHash over item-sized windows, implemented with DataFrame functions only.

Benchmark items are bucketed by size, and documents are split into sliding windows of those sizes. A window's SimHash
is the bitwise majority of its word hashes. A multi-index search finds every item window within a Hamming radius, and
each candidate is verified against weighted shingles of the whole item. The corpus is scanned twice and is never
shuffled unless the benchmark or the candidate set is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining
from tillworks.llm.frames import (
    broadcast_if_small,
    materialize_and_cleanup,
    exclude_documents,
)
from tillworks.llm.simhash import build_hamming_index, with_simhash, join_within_radius
from tillworks.sources.warehouse import release_materialized

# Words per window, all odd to avoid ties in the bitwise majority. Longer items match on any of their largest windows.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 21, 31, 45, 63)

_SHORT_WORD_BYTES = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Return the best matching passage per document and quoted item as (doc_id, item_id, similarity, word_start).

    Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation. A passage of
    the item's length matches if their weighted Jaccard similarity is at least `threshold`, with shingles weighted by
    inverse frequency across items. A verbatim quote is always found. An edited quote becomes a candidate if one of
    its windows is within `radius` bits of an item window, or if it keeps an unedited run of words of the minimum
    length implied by reaching the threshold with equal weights. Ties are broken by the earliest passage.

    An item shorter than a shingle must be quoted in full. Null texts and texts without words never match, nor does
    an item that is a single short word such as 'yes'. Rows with the same id, including null, are reported together
    under that id. Other columns are ignored.
    """
    min_run_length = F.least(
        "hashed", _min_intact_run(F.col("length"), threshold, shingle_size)
    )
    items = materialize_and_cleanup(
        benchmark.select("item_id", prevent_inlining(_tokenize()).alias("words"))
        .distinct()
        .withColumns(
            {"item": F.xxhash64("item_id", "words"), "length": F.size("words")}
        )
        .withColumn(
            "hashed",
            F.expr(
                f"length - int(octet_length(get(words, length - 1)) <= {_SHORT_WORD_BYTES})"
            ),
        )
        .withColumn(
            "sizes",
            F.array_distinct(
                F.array(_window_size(F.col("hashed")), _window_size(min_run_length))
            ),
        )
        .where("hashed > 0")
    )
    sizes = sorted(
        size for (size,) in items.select(F.explode("sizes")).distinct().collect()
    ) or [1]
    index = _index(items, sizes[-1], radius)
    candidates = materialize_and_cleanup(
        _find_candidates(docs, broadcast_if_small(index), sizes, radius)
    )
    verified = _score_passages(
        _extract_passages(docs, candidates), items, shingle_size
    ).where(F.col("similarity") >= threshold)
    best_match = F.max(
        F.struct("similarity", (-F.col("word_start")).alias("earliness"))
    )
    matches = materialize_and_cleanup(
        verified.groupBy("doc_id", "item_id").agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("word_start"),
        )
    )
    release_materialized(items, index, candidates)
    return matches


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows whose `doc_id` is flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, threshold))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _word_hashes() -> Column:
    """Hash each element of `words`.

    Short words repeat within a window and would dominate the bitwise majority, making unrelated texts look
    similar. They are therefore hashed together with the next word.
    """
    next_word = (
        f"if(octet_length(word) <= {_SHORT_WORD_BYTES}, get(words, place + 1), NULL)"
    )
    return F.expr(f"transform(words, (word, place) -> xxhash64(word, {next_word}))")


def _stride(size: int) -> int:
    return max(1, size // 3)


def _window_size(length: Column) -> Column:
    """Return the largest size for which a quote of `length` words contains a full document window at any offset."""
    return F.greatest(
        *(F.when(length >= size + _stride(size) - 1, size) for size in WINDOW_SIZES)
    )


def _min_intact_run(length: Column, threshold: float, shingle_size: int) -> Column:
    """Return a lower bound on the longest run of unchanged word hashes in a quote that reaches `threshold`.

    Assumes equal shingle weights. The threshold limits how many of the item's shingles can be lost, and each gap
    between two runs loses `shingle_size` - 1 of them. A run's last word is excluded because its hash may depend on
    the next word.
    """
    num_shingles = F.greatest(length - shingle_size + 1, F.lit(1))
    max_lost = F.floor(num_shingles * (1 - threshold) / (1 + threshold) + 1e-9)
    max_runs = F.floor(max_lost / max(shingle_size - 1, 1)) + 1
    return F.when(max_lost == 0, length).otherwise(
        F.greatest(
            F.ceil((num_shingles - max_lost) / max_runs) + shingle_size - 2, F.lit(1)
        )
    )


def _index(items: DataFrame, max_window_size: int, radius: int) -> DataFrame:
    """Build and materialize the Hamming index of all item windows. Intact-run windows need only exact-match keys."""
    windows = materialize_and_cleanup(
        with_simhash(_item_windows(items), max_window_size)
    )
    item_windows, run_windows = (
        windows.where(F.col("kind") == kind).drop("kind") for kind in (0, 1)
    )
    index = materialize_and_cleanup(
        build_hamming_index(item_windows, radius).union(
            build_hamming_index(run_windows, 0)
        )
    )
    release_materialized(windows)
    return index


def _item_windows(items: DataFrame) -> DataFrame:
    """Generate each item's windows at every offset, so one aligns with a document window wherever the quote starts.

    Windows cover the first `hashed` words. This excludes a trailing short word, whose hash depends on the text
    after the quote.
    """
    return (
        items.withColumn("hashes", _word_hashes())
        .selectExpr("*", "posexplode(sizes) AS (kind, size)")
        .withColumn("offset", F.expr("explode(sequence(0, hashed - size))"))
        .selectExpr(
            "item",
            "length",
            "kind",
            "size",
            "offset",
            "slice(hashes, offset + 1, size) AS hashes",
        )
    )


def _find_candidates(
    docs: DataFrame, index: DataFrame, sizes: Sequence[int], radius: int
) -> DataFrame:
    """Return candidate quotes as (doc_id, item, length, word_start), inferring each start from a window match."""
    size_strides = ", ".join(f"({size}, {_stride(size)})" for size in sizes)
    windows = (
        docs.select("doc_id", prevent_inlining(_tokenize()).alias("words"))
        .select("doc_id", _word_hashes().alias("hashes"))
        .selectExpr("*", f"inline(array({size_strides})) AS (size, stride)")
        .selectExpr(
            "*",
            "explode(if(size(hashes) >= size, sequence(0, size(hashes) - size, stride), NULL)) AS start",
        )
        .selectExpr(
            "doc_id", "size", "start", "slice(hashes, start + 1, size) AS hashes"
        )
    )
    window_matches = join_within_radius(with_simhash(windows, sizes[-1]), index, radius)
    return window_matches.selectExpr(
        "doc_id", "item", "length", "start - offset AS word_start"
    ).distinct()


def _extract_passages(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the words of each candidate passage. Only documents with a candidate are re-tokenized, once each."""
    candidate_ids = broadcast_if_small(
        materialize_and_cleanup(
            candidates.select(F.col("doc_id").alias("suspect")).distinct()
        )
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("suspect"))
    return (
        docs.select("doc_id", "text")
        .join(candidate_ids, same_id, "semi")
        .select("doc_id", prevent_inlining(_tokenize()).alias("words"))
        .join(candidates.withColumnRenamed("doc_id", "suspect"), same_id)
        .selectExpr(
            "doc_id",
            "item",
            "greatest(word_start, 0) AS word_start",
            "slice(words, greatest(word_start, 0) + 1, length + least(word_start, 0)) AS words",
        )
    )


def _shingles(shingle_size: int) -> Column:
    starts = f"sequence(1, greatest(size(words) - {shingle_size} + 1, 1))"
    return F.expr(
        f"explode(array_distinct(transform({starts}, at -> array_join(slice(words, at, {shingle_size}), ' '))))"
    )


def _score_passages(
    passages: DataFrame, items: DataFrame, shingle_size: int
) -> DataFrame:
    """Score passages by weighted Jaccard similarity, returning rows with doc_id, item_id, word_start and similarity.

    A passage shared by multiple documents is scored only once.
    """
    passages = materialize_and_cleanup(passages)
    item_count = items.count()

    def idf_weight(item_frequency: Column) -> Column:
        return F.log1p(item_count / item_frequency).cast("decimal(9, 6)")

    item_shingles = items.select(
        "item", "item_id", _shingles(shingle_size).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        idf_weight(F.count("*")).alias("weight")
    )
    item_totals = (
        item_shingles.join(weights, "shingle")
        .groupBy("item", "item_id")
        .agg(F.sum("weight").alias("whole"))
    )
    overlaps = (
        passages.select("item", "words")
        .distinct()
        .select(
            "item",
            F.xxhash64("words").alias("passage"),
            _shingles(shingle_size).alias("shingle"),
        )
        .join(weights, "shingle", "left")
        .join(
            item_shingles.selectExpr("item", "shingle", "true AS quoted"),
            ["item", "shingle"],
            "left",
        )
        .withColumn("weight", F.coalesce("weight", idf_weight(F.lit(1))))
        .groupBy("item", "passage")
        .agg(
            F.sum("weight").alias("own"), F.expr("sum(if(quoted, weight, 0)) AS shared")
        )
    )
    # Round so that floating-point error cannot exclude a passage that is exactly at the threshold.
    similarities = overlaps.join(item_totals, "item").selectExpr(
        "item",
        "passage",
        "item_id",
        "round(double(shared) / double(own + whole - shared), 12) AS similarity",
    )
    return passages.withColumn("passage", F.xxhash64("words")).join(
        similarities, ["item", "passage"]
    )
