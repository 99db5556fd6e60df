import hashlib
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tillworks.llm import queries
from tillworks.llm.prefix_doubling import find_duplicate_prefixes
from tillworks.llm.repeated_spans import (
    find_repeated_spans,
    remove_repeated_spans,
    with_spans_removed,
)
from tillworks.sources.literals import literal_table


def brute_force_span_dedup(texts: dict, min_length: int) -> dict:
    """Compute each document's removed spans and remaining bytes by brute force."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return result


def run_span_dedup(docs_df, min_length) -> dict:
    rows = collect_by_id(
        with_spans_removed(docs_df, find_repeated_spans(docs_df, min_length))
    )
    return {
        doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in rows.items()
    }


@pytest.fixture
def small_batches(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_sample_matches_brute_force(spark, sample_data, sample_texts):
    actual = collect_by_id(queries.repeated_passages(spark, sample_data))
    assert actual.keys() == sample_texts.keys()
    for doc_id, (spans, remaining_bytes) in brute_force_span_dedup(
        sample_texts, 100
    ).items():
        size = len(sample_texts[doc_id].encode())
        assert actual[doc_id] == (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )


def test_prefix_ranks_preserve_byte_equality_and_order(spark, rng, small_batches):
    texts = ["".join(rng.choices("ab", k=300)).encode() for _ in range(4)] + [
        b"a" * 500
    ]
    rows = [(doc_id, 0, text) for doc_id, text in enumerate(texts)]
    segments_df = literal_table(spark, rows, "doc_id long, origin int, bytes binary")
    ranks = {
        (doc_id, start): rank
        for doc_id, start, rank in find_duplicate_prefixes(
            segments_df, 11, first_bytes=1
        ).collect()
    }
    windows = {
        (doc_id, start): text[start : start + 11]
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 10)
    }
    all_windows = list(windows.values())
    assert {
        position
        for position, window in windows.items()
        if all_windows.count(window) > 1
    } <= ranks.keys()
    ranked_windows = sorted(
        {(rank, windows[position]) for position, rank in ranks.items()}
    )
    assert [window for _, window in ranked_windows] == sorted(
        {window for _, window in ranked_windows}
    )
    assert len(ranked_windows) == len(set(ranks.values())) and len(ranks) < len(windows)


@pytest.mark.parametrize("length", [1, 13, 100])
def test_overlapping_periodic_and_spliced_repeats(spark, rng, small_batches, length):
    base = random_text(rng, 150, "abé")
    texts = [
        base,
        *(apply_random_edits(rng, base, 4) for _ in range(20)),
        base,
        "ab" * 400,
        "ba" * 60,
        (base[:130] + "|") * 5,
    ]
    texts += [
        random_text(rng, 9)
        + base[start : start + rng.randint(70, 110)]
        + random_text(rng, 9)
        for start in range(0, 600, 7)
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts, strict=True)
    )
    assert run_span_dedup(
        make_documents(spark, texts_by_id), length
    ) == brute_force_span_dedup(texts_by_id, length)


def test_length_threshold_is_exact_and_spans_do_not_cross_documents(spark, rng):
    base = random_text(rng, 100)
    texts = [base[:200], base[200:], f"#{base[:99]}#", f"%{base[:100]}%", base[150:250]]
    actual = run_span_dedup(make_documents(spark, texts), 100)
    assert [actual[doc_id][0] for doc_id in range(5)] == [[], [], [], [(1, 101)], []]


def test_handles_edge_case_rows_and_empty_input(spark, rng):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, random_text(rng, 30_000) * 2]))
    assert run_span_dedup(
        with_conflicting_columns(
            with_duplicate_and_null_ids(make_documents(spark, texts))
        ),
        100,
    ) == brute_force_span_dedup(texts, 100)
    assert run_span_dedup(make_documents(spark, []), 100) == {}


def test_removal_leaves_valid_text_and_drops_emptied_documents(spark, rng):
    passage = random_text(rng, 40)
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [f"{passage}é", f"intro:{passage}è end", passage, None, ""]
        )
    )
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        0: f"{passage}é",
        1: "intro: end",
        3: None,
        4: "",
    }
