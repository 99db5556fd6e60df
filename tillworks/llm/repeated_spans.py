"""Suffix-array deduplication: remove long substrings that also occur earlier in the corpus (Lee et al., 2022).

A window is the `length` bytes starting at a position. Prefix doubling ranks the windows, and all but the first of each
rank are duplicates. Sorting one row per corpus byte is too expensive, so two lossless prefilter passes run first. They
group consecutive windows into segments by their anchor (minimizer), the substring with the smallest hash:

- Equal windows have equal anchors, so a segment with a unique anchor contains no duplicates.
- Identical segments contain identical windows, so only the first needs ranking and the rest are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.frames import (
    ensure_deterministic_order,
    deduplicate_by_id,
    materialize_and_cleanup,
)
from tillworks.llm.prefix_doubling import find_duplicate_prefixes
from tillworks.llm.ragged import (
    Ragged,
    sliding_uint64,
    hash_slices,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    mix64,
)
from tillworks.operators.skew import join_aggregate
from tillworks.sources.quoting import sql_name
from tillworks.sources.warehouse import release_materialized

# Anchor sizes as fractions of a window. Short anchors produce fewer segments; long ones leave fewer candidate windows.
_ANCHOR_SHARES = (0.32, 0.94)
_BATCH_BYTES = 1 << 16


def find_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return (doc_id, spans) for documents containing a substring of `length` bytes that also occurs earlier.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same one. Occurrences may
    overlap but never cross documents. `spans` lists the maximal (start, end) ranges of repeated UTF-8 bytes,
    zero-based and sorted. Null and short texts have no spans. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    fragments = deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        F.lit(0).alias("origin"),
        F.col("text").cast("binary").alias("bytes"),
    )
    prefiltered = []
    for fraction in _ANCHOR_SHARES:
        prefiltered.append(
            materialize_and_cleanup(
                _prefilter_windows(fragments, length, max(1, int(fraction * length)))
            )
        )
        previous = fragments
        fragments = materialize_and_cleanup(
            _trim_to_windows(fragments, prefiltered[-1].where("NOT repeated"), length)
        )
        release_materialized(previous)

    duplicates = _exclude_first_occurrences(find_duplicate_prefixes(fragments, length))
    for windows in prefiltered:
        duplicates = duplicates.union(
            windows.where("repeated").select(*duplicates.columns)
        )
    spans = materialize_and_cleanup(_merge_spans(duplicates, length))
    release_materialized(fragments, *prefiltered)
    return spans


def with_spans_removed(docs: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Add each document's `spans` from `find_repeated_spans`, and `kept`, the bytes outside those spans.

    Null text is treated as empty. Existing `spans` and `kept` columns are replaced.
    """
    joined = (
        deduplicate_by_id(docs).drop("spans").join(repeated_spans, "doc_id", "left")
    )
    remaining_bytes = F.coalesce(
        _bytes_outside_spans(F.col("spans"), whole_characters=False),
        F.col("text").cast("binary"),
        F.lit(b""),
    )
    return joined.withColumns(
        {"kept": remaining_bytes, "spans": F.coalesce("spans", F.array())}
    )


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, preserving the input columns.

    Characters split by a span boundary are also removed. Documents whose entire text is removed are dropped.
    Texts that were already null or empty are unchanged.
    """
    docs = deduplicate_by_id(docs)
    repeated_spans = find_repeated_spans(docs, length)
    spans = repeated_spans["spans"]
    full_text_span = F.expr(
        "array(named_struct('start', 0, 'end', octet_length(text)))"
    )
    return (
        docs.join(repeated_spans, "doc_id", "left")
        .where(~spans.eqNullSafe(full_text_span))
        .withColumn(
            "text",
            F.coalesce(
                _bytes_outside_spans(spans, whole_characters=True).cast("string"),
                "text",
            ),
        )
        .drop(spans)
        .select(*map(sql_name, docs.columns))
    )


def _prefilter_windows(
    fragments: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Return [start, end) ranges of window starts that are known duplicates (`repeated`) or candidates for ranking.

    Windows outside these ranges do not repeat any earlier window.
    """

    def generate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                _minimizer_segments(batch[part], length, anchor_size)
                for part in iter_batch_slices(batch["bytes"], _BATCH_BYTES)
            ]
            yield _preaggregate_segments(pa.concat_batches(parts))

    schema = "doc_id long, origin int, start int, windows int, route long, content long, copy boolean, rival boolean"
    window_spec = Window.partitionBy("route").orderBy("content", "doc_id", "start")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = F.col("copy") | F.lag("content").over(window_spec).eqNullSafe(
        F.col("content")
    )
    has_conflict = F.max("rival").over(full_frame) | (
        F.min("content").over(full_frame) != F.max("content").over(full_frame)
    )
    # A segment's shuffle key (`route`) depends on the rest of its batch, so task retries must produce the same batches.
    runs = (
        ensure_deterministic_order(fragments, "doc_id", "origin")
        .mapInArrow(generate_segments, schema)
        .select(
            "doc_id",
            "origin",
            "start",
            "windows",
            is_duplicate.alias("repeated"),
            has_conflict.alias("rivalled"),
        )
        .where("repeated OR rivalled")
        .repartition("doc_id", "origin")
        .groupBy("doc_id", "origin", "repeated")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("windows")).alias("ends"),
        )
    )
    # Merge adjacent segments by dropping their shared boundaries.
    starts, ends = (
        F.sort_array(F.array_except(*pair))
        for pair in (("starts", "ends"), ("ends", "starts"))
    )
    return runs.select(
        "doc_id",
        "origin",
        "repeated",
        F.inline(F.arrays_zip(starts, ends)).alias("start", "end"),
    )


def _minimizer_segments(
    fragments: pa.RecordBatch, length: int, anchor_size: int
) -> pa.RecordBatch:
    """Group consecutive windows by leftmost minimizer, hashing the minimizer (`anchor`) and the segment (`digest`)."""
    text = Ragged.of_texts(fragments["bytes"])
    window_counts = np.maximum(text.lengths - length + 1, 0)
    window_starts = concat_ranges(text.offsets[:-1], window_counts)
    hashes = _sliding_hashes(text.values, anchor_size)
    minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, length - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    boundaries = np.flatnonzero(
        Ragged(minimizers[window_starts], lengths_to_offsets(window_counts)).changes()
    )
    starts = window_starts[boundaries]
    sizes = np.diff(boundaries, append=len(window_starts))
    rows = np.searchsorted(text.offsets, starts, "right") - 1
    origins = fragments["origin"].to_numpy()[rows]
    return pa.record_batch(
        {
            "doc_id": fragments["doc_id"].to_numpy()[rows],
            "origin": origins,
            "start": (origins + starts - text.offsets[rows]).astype(np.int32),
            "windows": sizes.astype(np.int32),
            "anchor": hashes[minimizers[starts].astype(np.uint32)].view(np.int64),
            "digest": hash_slices(
                text.values, starts, starts + sizes + length - 1
            ).view(np.int64),
        }
    )


def _sliding_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes starting at each position. Only hashes of complete windows are meaningful."""
    initial_width = min(size, 8)
    hashes = mix64(sliding_uint64(data) & np.uint64(256**initial_width - 1))
    steps = list(_doubling_steps(initial_width, size))
    for step, multiplier in zip(
        steps, mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1, strict=True
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _doubling_steps(width: int, final_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from `width` to `final_width`, at most doubling it each step."""
    while width < final_width:
        yield (step := min(width, final_width - width))
        width += step


def _preaggregate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicates within a batch and assign shuffle keys, so each anchor or digest keys at most one of its rows.

    The first segment of each anchor is keyed by that anchor. `rival` indicates whether segments with different bytes
    share the anchor, and those are keyed by digest. Exact duplicates (`copy`) are already resolved and are keyed by
    position.
    """
    segments = segments.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
    hashes_pdf = segments.select(["anchor", "digest"]).to_pandas()
    is_duplicate = hashes_pdf.duplicated().to_numpy()
    anchor_seen = hashes_pdf["anchor"].duplicated().to_numpy()
    anchor = hashes_pdf["anchor"].to_numpy()
    digest = hashes_pdf["digest"].to_numpy()
    position = (segments["doc_id"].to_numpy() << 20) + segments["start"].to_numpy()
    shuffle_columns = {
        "route": np.select([is_duplicate, anchor_seen], [position, digest], anchor),
        "content": np.select([is_duplicate, anchor_seen], [0, anchor], digest),
        "copy": is_duplicate,
        "rival": hashes_pdf["anchor"]
        .isin(anchor[anchor_seen & ~is_duplicate])
        .to_numpy(),
    }
    return pa.record_batch(
        {name: segments[name] for name in ("doc_id", "origin", "start", "windows")}
        | shuffle_columns
    )


def _trim_to_windows(
    fragments: DataFrame, windows: DataFrame, length: int
) -> DataFrame:
    """Slice text fragments down to the bytes covered by each range of windows."""
    return fragments.join(windows, ["doc_id", "origin"]).selectExpr(
        "doc_id",
        "start AS origin",
        f"substring(bytes, start - origin + 1, end - start + {length - 1}) AS bytes",
    )


def _exclude_first_occurrences(ranks: DataFrame) -> DataFrame:
    """Return every window start except the earliest of each rank, as [start, end) ranges of length 1."""
    position = F.col("doc_id").cast("decimal(19)") * 2**31 + F.col("start")
    first_positions = ranks.groupBy("rank").agg(F.min(position).alias("first"))
    duplicates = join_aggregate(ranks, first_positions, ["rank"]).where(
        position > F.col("first")
    )
    return duplicates.select("doc_id", "start", (F.col("start") + 1).alias("end"))


def _merge_spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Merge overlapping or adjacent duplicate windows into maximal byte spans per document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_max_end = (
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + length
        - 1
    )
    return (
        duplicates.withColumn("gap", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("gap").over(running_frame))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), (F.max("end") + length - 1).alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of `text` outside `spans`, or null for null spans. Only texts with spans are sent to Python."""

    def remove_spans(text: bytes, spans_to_remove: list[dict]) -> bytes:
        boundaries = [
            0,
            *(
                offset
                for span in spans_to_remove
                for offset in (span["start"], span["end"])
            ),
            len(text),
        ]
        pieces = (
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        return b"".join(
            piece.decode(errors="ignore").encode() if whole_characters else piece
            for piece in pieces
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans_to_remove: pa.Array) -> pa.Array:
        rows = zip(texts, spans_to_remove.to_pylist(), strict=True)
        return pa.array(
            (
                remove_spans(text.as_py(), spans) if spans else None
                for text, spans in rows
            ),
            pa.binary(),
        )

    return remove_spans_udf(
        F.when(spans.isNotNull(), F.col("text").cast("binary")), spans
    )
