import math

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tillworks.llm import frames, queries
from tillworks.llm.decontamination import (
    WINDOW_SIZES,
    decontaminate,
    find_contamination,
)
from tillworks.llm.simhash import build_hamming_index, with_simhash, join_within_radius
from tillworks.sources.files import read_dataset
from tillworks.sources.literals import literal_table


def make_benchmark(spark, texts):
    return literal_table(spark, list(enumerate(texts)), "item_id long, text string")


def test_sample_contamination_flags_match_substring_search(
    spark, sample_data, sample_texts
):
    items = read_dataset(spark, sample_data, "benchmark").collect()
    actual = collect_by_id(queries.benchmark_contamination(spark, sample_data))
    match_counts = {
        doc_id: sum(item.text in text for item in items)
        for doc_id, text in sample_texts.items()
    }
    assert any(match_counts.values())
    assert {
        doc_id: (row.contaminated, row.n_items) for doc_id, row in actual.items()
    } == {doc_id: (count > 0, count) for doc_id, count in match_counts.items()}


def test_simhash_is_bitwise_majority(spark, rng):
    windows = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in WINDOW_SIZES * 3
    ]
    fingerprints = with_simhash(
        literal_table(spark, list(enumerate(windows)), "id int, hashes array<long>"),
        WINDOW_SIZES[-1],
    )
    for window_id, fingerprint in fingerprints.collect():
        bit_counts = [
            sum(value >> bit & 1 for value in windows[window_id]) for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * count > len(windows[window_id]) for count in bit_counts
        ]


@pytest.mark.parametrize("radius", [3, 7])
def test_hamming_radius_join_matches_brute_force(spark, rng, radius):
    def make_fingerprints(id_col, values):
        rows = [(row_id, 5, value - 2**63) for row_id, value in enumerate(values)]
        return literal_table(spark, rows, f"{id_col} int, size int, fingerprint long")

    entries = [rng.getrandbits(64) for _ in range(40)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        for value in entries * 60
    ]
    matches = join_within_radius(
        make_fingerprints("probe", probes),
        build_hamming_index(make_fingerprints("entry", entries), radius),
        radius,
    )
    assert set(matches.select("probe", "entry").collect()) == {
        (probe_id, entry_id)
        for probe_id, probe in enumerate(probes)
        for entry_id, entry in enumerate(entries)
        if (probe ^ entry).bit_count() <= radius
    }


@pytest.mark.parametrize("max_broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_detects_items_across_lengths_and_offsets(
    spark, rng, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    items = [random_text(rng, length) for length in [*range(2, 90, 3), 400]]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(22)]
    texts = [
        f"{random_text(rng, offset)}: {items[item_id].upper().replace(' ', ', ')}. {random_text(rng, offset % 2)}"
        for item_id, offset in cases
    ]
    matches = collect_by_id(
        find_contamination(
            make_documents(spark, [*texts, random_text(rng, 5000)]),
            make_benchmark(spark, items),
        )
    )
    assert matches == {
        doc_id: (doc_id, item_id, 1.0, offset)
        for doc_id, (item_id, offset) in enumerate(cases)
    }


def test_detects_small_edits_but_not_reversed_or_truncated_items(spark, rng):
    items = [random_text(rng, 60).split() for _ in range(40)]
    edited_items = [[*words[:30], "changed", *words[31:]] for words in items]
    negatives = [words[::-1] for words in items] + [words[:40] for words in items]
    passages = map(" ".join, edited_items + negatives)
    docs = make_documents(
        spark,
        [
            f"{random_text(rng, rng.randint(9, 40))} {passage} {random_text(rng, 30)}"
            for passage in passages
        ],
    )
    matches = collect_by_id(
        find_contamination(
            docs, make_benchmark(spark, [" ".join(words) for words in items])
        )
    )
    assert len(matches) == 40
    assert all(
        row.doc_id == row.item_id and 0.8 <= row.similarity <= 51 / 61 + 1e-9
        for row in matches.values()
    )


def test_edited_item_detection_matches_brute_force(spark, rng):
    def build_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def max_jaccard(words, item):
        windows = (
            build_shingles(words[i : i + len(item)])
            for i in range(len(words) - len(item) + 1)
        )
        return max(
            len(window & build_shingles(item)) / len(window | build_shingles(item))
            for window in windows
        )

    items = [
        random_text(rng, length).split()
        for length in [*range(13, 70, 2), 100, 140, 200]
    ]
    texts, expected = [], set()
    for item_id, item in enumerate(items):
        for n_removed, n_inserted in [(1, 1), (1, 0), (0, 1)] * 6:
            edited_item = list(item)
            for i in rng.sample(range(len(item)), max(1, len(item) // 48)):
                edited_item[i : i + n_removed] = random_text(rng, n_inserted).split()
            words = [
                *random_text(rng, rng.randint(5, 30)).split(),
                *edited_item,
                *random_text(rng, 9).split(),
            ]
            if max_jaccard(words, item) >= 0.8:
                expected.add((len(texts), item_id))
            texts.append(" ".join(words))
    matches = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, [" ".join(item) for item in items]),
    )
    pairs = set(matches.select("doc_id", "item_id").collect())
    assert len(texts) / 3 < len(expected) < len(texts)
    assert (
        pairs == expected
    ), f"{len(pairs & expected)} of {len(expected)} found, {len(pairs - expected)} too many"


def test_downweights_shingles_shared_by_many_items(spark, rng):
    template = random_text(rng, 54)
    items = [f"{template} {random_text(rng, 4)}" for _ in range(30)]
    docs = make_documents(
        spark, [f"{random_text(rng, 30)} {template} {random_text(rng, 30)}"]
    )
    shared_weight = 50 * math.log(2)
    unique_weight = 4 * math.log(31)
    matches = find_contamination(docs, make_benchmark(spark, items), threshold=0.1)
    similarities = [row.similarity for row in matches.collect()]
    assert similarities == pytest.approx(
        [shared_weight / (shared_weight + 2 * unique_weight)] * 30, abs=1e-5
    )


def test_handles_edge_case_rows(spark, rng):
    item = random_text(rng, 20)
    items = make_benchmark(spark, [item, None, "", "?!"]).selectExpr(
        "*", "0 AS words", "0 AS size", "0 AS item"
    )
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(
            make_documents(
                spark, [*EDGE_CASE_TEXTS, f"{random_text(rng, 200_000)} {item}"]
            )
        )
    )
    clean_docs = decontaminate(docs, items.union(items))
    assert clean_docs.columns == docs.columns
    assert sorted(
        row.doc_id for row in clean_docs.select("doc_id").collect()
    ) == sorted([*range(len(EDGE_CASE_TEXTS))] * 2)


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        find_contamination(
            make_documents(spark, ["some text"]), make_benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, ["some text"])
        ).collect()
        == []
    )
