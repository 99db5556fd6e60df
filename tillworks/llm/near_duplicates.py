"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets two sets of m half-keys, and each pair in their cross product is the key of one hash table, so
m * m tables need minhashes for only 2 * m half-keys. Documents that share a table key are verified on their full
shingle sets, in bounded-size tiles that emit only a spanning forest rather than all matching pairs.
"""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    apply_text_udf,
    materialize_and_cleanup,
    exclude_documents,
)
from tillworks.llm.shingles import TensoredMinHash, cluster_similar_sets, shingle_sets
from tillworks.operators.components import connected_components
from tillworks.operators.skew import join_aggregate, task_count
from tillworks.sources.warehouse import release_materialized

# Per-document overhead added to the text size, which also bounds the number of documents per tile.
_BYTES_PER_DOCUMENT = 2_000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    tile_bytes: int = 4_000_000,
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id, kept) per document with an integer id.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component, and that document is marked `kept`.
    The false negative rate is `miss_rate` for pairs exactly at the threshold, and far lower for more similar pairs.

    A text with too few words forms one shingle. A null or blank text has none and never matches. Rows are deduplicated
    by id, and rows without an id are dropped. `tile_bytes` bounds memory use and does not affect the result.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    minhash = TensoredMinHash.for_threshold(threshold, miss_rate)
    sketch = apply_text_udf(
        lambda texts: minhash.sketch(shingle_sets(texts, shingle_words)),
        "text",
        "n_shingles long, digest binary, half_keys array<long>",
    )
    estimated_bytes = (F.octet_length("text").cast("long") + _BYTES_PER_DOCUMENT).alias(
        "weight"
    )
    sketches = materialize_and_cleanup(
        docs.select("doc_id", estimated_bytes, sketch.alias("sketch")).select(
            "doc_id", "weight", "sketch.*"
        )
    )

    # Deduplicate identical shingle sets so each is searched once, under its smallest document id.
    nonempty_sketches = sketches.where("n_shingles > 0")
    canonical_ids = nonempty_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    exact_duplicates = join_aggregate(
        nonempty_sketches, canonical_ids.where("copies > 1"), ["digest"]
    ).where("doc_id != original")
    exact_duplicates = materialize_and_cleanup(
        exact_duplicates.select("doc_id", "original")
    )

    groups = _candidate_groups(
        nonempty_sketches.join(broadcast_if_small(exact_duplicates), "doc_id", "anti"),
        minhash.half_keys,
    )
    candidate_ids = broadcast_if_small(
        materialize_and_cleanup(groups.select("doc_id").distinct())
    )
    texts = materialize_and_cleanup(docs.join(candidate_ids, "doc_id", "semi"))
    labels = _CandidateVerifier(
        texts, Fraction(str(threshold)), shingle_words, tile_bytes
    ).components(groups)
    clusters = materialize_and_cleanup(
        sketches.join(exact_duplicates, "doc_id", "left")
        .withColumn("original", F.coalesce("original", "doc_id"))
        .join(labels.withColumnRenamed("doc_id", "original"), "original", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("label", "original").alias("component_id"),
        )
    )
    release_materialized(sketches, exact_duplicates, groups, texts, labels)
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` marks as `kept`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, cluster_near_duplicates(docs, threshold, shingle_words).where("NOT kept")
    )


def _candidate_groups(sketches: DataFrame, half_key_count: int) -> DataFrame:
    """Return rows (pivot, doc_id, weight), merging the LSH buckets of all tables by their smallest id, the pivot.

    A table key can collide only if both its halves do, so most documents are pruned before table keys are built.
    """
    half_keys = sketches.select(
        "doc_id", "weight", F.posexplode("half_keys").alias("place", "key")
    )
    is_first_half = F.col("place") < half_key_count
    shared_half_keys = materialize_and_cleanup(
        _filter_shared_buckets(half_keys)
        .groupBy("doc_id", "weight")
        .agg(
            F.collect_list(F.when(is_first_half, F.col("key"))).alias("firsts"),
            F.collect_list(F.when(~is_first_half, F.col("key"))).alias("seconds"),
        )
    )
    table_keys = (
        shared_half_keys.repartition(
            task_count(shared_half_keys.sparkSession), "doc_id"
        )
        .withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .select("doc_id", "weight", F.xxhash64("first", "second").alias("key"))
    )
    groups = materialize_and_cleanup(
        _filter_shared_buckets(table_keys)
        .select("pivot", "doc_id", "weight")
        .distinct()
    )
    release_materialized(shared_half_keys)
    return groups


def _filter_shared_buckets(doc_keys: DataFrame) -> DataFrame:
    """Keep rows whose `key` is shared with another document, adding the bucket's smallest id as `pivot`."""
    buckets = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    return join_aggregate(
        doc_keys, buckets.where("members > 1").drop("members"), ["key"]
    )


class _CandidateVerifier:
    """Finds all near-duplicate links within candidate groups, given the `texts` (doc_id, text) of their members."""

    def __init__(
        self, texts: DataFrame, threshold: Fraction, shingle_words: int, tile_bytes: int
    ):
        self.texts = texts
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.tile_bytes = tile_bytes

    def components(self, groups: DataFrame) -> DataFrame:
        """Return rows (doc_id, label) for linked documents, where label is the smallest id in the component.

        Large groups are first split into chunks that each include the pivot, which resolves close duplicates in
        linear time. Only members outside the group's largest component are then compared with the other chunks.
        """
        members = materialize_and_cleanup(self._chunked(groups, ["pivot"]))
        pivots = members.where("doc_id = pivot").withColumn(
            "chunk", _explode_range(F.col("chunks"))
        )
        tiles = (
            members.where("doc_id != pivot")
            .unionByName(pivots)
            .withColumn("label", F.col("doc_id"))
        )
        labels = _label_components(self._links(tiles, ["pivot", "chunk"]))

        multi_chunk_members = members.where("chunks > 1").select(
            "pivot", "doc_id", "weight"
        )
        if multi_chunk_members.isEmpty():
            return labels
        multi_chunk_members = materialize_and_cleanup(
            multi_chunk_members.join(labels, "doc_id", "left").withColumn(
                "label", F.coalesce("label", "doc_id")
            )
        )
        cross_chunk_edges = self._links(
            self._crossed(self._linkable(multi_chunk_members)),
            ["pivot", "chunk", "other_chunk"],
        )
        return (
            labels
            if cross_chunk_edges.isEmpty()
            else _label_components(cross_chunk_edges.union(labels))
        )

    def _chunked(self, members: DataFrame, group_keys: list[str]) -> DataFrame:
        """Add `chunks`, the number of chunks each group needs, and `chunk`, the member's hash-assigned chunk."""
        chunk_counts = members.groupBy(*group_keys).agg(
            F.ceil(F.sum("weight") / self.tile_bytes).alias("chunks")
        )
        return join_aggregate(members, chunk_counts, group_keys).withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id"), "chunks")
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune members with too many unshared shingles to reach the threshold, e.g. pages sharing only boilerplate."""
        shingle_words = self.shingle_words
        shingles = apply_text_udf(
            lambda texts: [shingle_sets(texts, shingle_words).to_lists()],
            "text",
            "hashes array<long>",
        )
        unmatchable_docs = (
            self.texts.join(members.select("doc_id").distinct(), "doc_id", "semi")
            .select("doc_id", F.inline(F.array(shingles)))
            .select(
                "doc_id",
                F.size("hashes").cast("long").alias("size"),
                F.explode("hashes").alias("shingle"),
            )
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                F.min("doc_id").alias("doc_id"),
                F.min("size").alias("size"),
            )
            .where("holders = 1")
            .groupBy("doc_id", "size")
            .count()
            .where(
                f"(size - count) * {self.threshold.denominator} < size * {self.threshold.numerator}"
            )
        )
        return materialize_and_cleanup(members.join(unmatchable_docs, "doc_id", "anti"))

    def _crossed(self, members: DataFrame) -> DataFrame:
        """Build tiles (chunk, other_chunk) pairing each member outside the largest component with its whole group.

        Those members are flagged `stray`. The largest component's chunks get negative ids and are never paired together.
        """
        component_sizes = members.groupBy("pivot", "label").count()
        largest_components = component_sizes.groupBy("pivot").agg(
            F.max(F.struct("count", "label"))["label"].alias("main")
        )
        flagged = materialize_and_cleanup(
            join_aggregate(members, largest_components, ["pivot"]).withColumn(
                "stray", F.col("label") != F.col("main")
            )
        )
        chunked = materialize_and_cleanup(self._chunked(flagged, ["pivot", "stray"]))
        chunk_counts = chunked.groupBy("pivot").agg(
            F.expr("max(if(stray, chunks, 0)) AS stray_chunks"),
            F.expr("max(if(stray, 0, chunks)) AS main_chunks"),
        )
        signed_chunk_id = F.expr("if(stray, chunk, -1 - chunk)")
        return (
            join_aggregate(chunked, chunk_counts.where("stray_chunks > 0"), ["pivot"])
            .withColumn(
                "partner",
                F.expr(
                    "explode(sequence(if(stray, -main_chunks, 0), stray_chunks - 1))"
                ),
            )
            .withColumns(
                {
                    "chunk": F.least(signed_chunk_id, "partner"),
                    "other_chunk": F.greatest(signed_chunk_id, "partner"),
                }
            )
        )

    def _links(self, tiles: DataFrame, tile_keys: Sequence[str]) -> DataFrame:
        """Return edges (src, dst) between the labels of verified near-duplicates in each tile."""
        threshold = self.threshold
        shingle_words = self.shingle_words

        def verify_tile(members: pa.Table) -> pa.Table:
            labels = members["label"].to_numpy()
            merged_labels = cluster_similar_sets(
                shingle_sets(members["text"].combine_chunks(), shingle_words),
                labels,
                threshold,
            )
            return pa.table(
                {
                    "src": labels[merged_labels != labels],
                    "dst": merged_labels[merged_labels != labels],
                }
            )

        return materialize_and_cleanup(
            tiles.select(*tile_keys, "doc_id", "label")
            .join(self.texts, "doc_id")
            .repartition(task_count(tiles.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(verify_tile, "src long, dst long")
        )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    labels = components.groupBy("component").agg(F.min("node").alias("label"))
    return materialize_and_cleanup(
        join_aggregate(components, labels, ["component"]).select(
            F.col("node").alias("doc_id"), "label"
        )
    )
