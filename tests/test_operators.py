"""Tests comparing the generic operators with brute-force results on small random inputs with hot keys."""

import random
from collections import Counter
from functools import cache
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, largest_task_share, get_physical_plan
from tillworks.operators import cooccurrence, edit_distance, skew
from tillworks.operators.bloom import BloomFilter
from tillworks.operators.components import connected_components
from tillworks.operators.containment import NeedleIndex
from tillworks.operators.edit_distance import edit_distance_join
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.minhash import jaccard_similarity_join
from tillworks.operators.ordering import (
    get_rows_at_positions,
    with_group_positions,
    with_positions,
)
from tillworks.operators.overlap import find_shared_tokens
from tillworks.sources.literals import literal_table


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs run across multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def word(rng, alphabet, min_length, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def test_fan_out_join_matches_inner_join(spark, rng):
    keys = ["hot"] * 6 + ["warm"] * 3 + [None, *"abcdefgh"]
    left_df, right_df = (
        literal_table(
            spark,
            [(rng.choice(keys), rng.randrange(60)) for _ in range(150)],
            f"key string, {column} int",
        )
        for column in ("ours", "theirs")
    )
    assert row_multiset(
        skew.fan_out_join(left_df, right_df, ["key"], hot_pairs=60)
    ) == row_multiset(left_df.join(right_df, "key"))


def make_keyed_df(spark, value_column, num_rows, keys=1):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"id % {keys} AS key", f"id AS {value_column}"
    )


@pytest.mark.parametrize(
    ("ours", "theirs"), [(400, 400), (500, 40_000), (40_000, 500), (1, 200_000)]
)
def test_fan_out_join_distributes_hot_key_with_skew_on_either_side(spark, ours, theirs):
    joined_df = skew.fan_out_join(
        make_keyed_df(spark, "ours", ours),
        make_keyed_df(spark, "theirs", theirs),
        ["key"],
    )
    assert largest_task_share(joined_df, expected_rows=ours * theirs) < 0.5


def test_fan_out_join_splits_all_keys_when_many_are_hot(spark):
    dfs = (
        make_keyed_df(spark, column, 12_000 * 8, keys=12_000)
        for column in ("ours", "theirs")
    )
    key_tasks_df = skew.fan_out_join(*dfs, ["key"], hot_pairs=10).select(
        "key", F.spark_partition_id().alias("task")
    )
    assert (
        key_tasks_df.distinct().groupBy("key").count().where("count > 1").count()
        == 12_000
    )


def test_fan_out_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        skew.fan_out_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


def test_join_with_duplicates_matches_inner_join(spark):
    left_df = spark.range(900).selectExpr(
        "if(id < 800, 'hot', 'cold') AS key", "nullif(id % 3, 0) AS ours"
    )
    right_df = spark.range(9).selectExpr(
        "if(id < 7, 'hot', 'cold') AS key", "id % 2 AS theirs"
    )
    assert row_multiset(
        skew.join_with_duplicates(left_df, right_df, ["key"])
    ) == row_multiset(left_df.join(right_df, "key"))


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    df = literal_table(
        spark, [("a", 1), (None, 2), ("c", 1001)], "name string, times bigint"
    )
    repeated_df = skew.repeat_rows(df, "times", run_length=10)
    assert row_multiset(repeated_df) == {("a",): 1, (None,): 2, ("c",): 1001}
    assert largest_task_share(repeated_df, expected_rows=1004) < 0.5


def test_repeat_rows_does_not_repartition_small_counts(spark):
    df = spark.range(100, numPartitions=1).selectExpr("id", "2L AS times")
    assert largest_task_share(skew.repeat_rows(df, "times"), expected_rows=200) == 1


def test_join_aggregate_allows_aqe_skew_join_with_downstream_aggregation(
    spark, many_tasks, configure
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS load"
    )
    joined_df = skew.join_aggregate(df, df.groupBy("key").count(), ["key"]).distinct()
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_positions_are_consecutive_across_range_partitions(spark, rng, many_tasks):
    rows = [(rng.choice("aaabc"), number) for number in rng.sample(range(500), 500)]
    df = literal_table(spark, rows, "name string, number int").repartition(3)
    expected = [(*row, position) for position, row in enumerate(sorted(rows))]
    assert row_multiset(with_positions(df, ["name", "number"])) == Counter(expected)
    for head_size in (0, 1000):
        assert row_multiset(
            get_rows_at_positions(df, ["name", "number"], [0, 321, 500], head_size)
        ) == Counter(expected[::321])
    expected_by_group = [
        (name, number, sum(n == name and m < number for n, m in rows))
        for name, number in rows
    ]
    assert row_multiset(with_group_positions(df, "name", "number", "place")) == Counter(
        expected_by_group
    )


def test_needle_index_finds_each_matching_substring_once(spark, rng):
    patterns = {("k", rng.choice("xy"), word(rng, "abé", 1, 9)) for _ in range(400)}
    texts = [
        ("k", rng.choice("xy"), word(rng, "abé", 1, 40), text_id)
        for text_id in range(100)
    ]
    schema = "kind string, scope string, value string"
    patterns_df = literal_table(spark, sorted(patterns), schema)
    index = NeedleIndex.of(patterns_df, ["kind", "scope"], "value")
    candidates_df = index.candidates(
        literal_table(spark, texts, f"{schema}, number int")
    )
    matches_df = candidates_df.join(patterns_df, patterns_df.columns)
    assert row_multiset(matches_df) == Counter(
        (kind, scope, pattern, text_id)
        for kind, scope, pattern in patterns
        for _, text_scope, text, text_id in texts
        if scope == text_scope and pattern in text
    )


@pytest.mark.parametrize(
    ("entered", "max_blocks", "most_absent"),
    [(0, 1, 0), (5_000, 2**20, 750), (5_000, 2, 15_000)],
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, entered, max_blocks, most_absent
):
    key = F.xxhash64("id")
    positives = row_multiset(
        BloomFilter.of(spark.range(entered), key, max_blocks).sift(
            spark.range(20_000), key
        )
    )
    assert (
        row_multiset(spark.range(entered))
        <= positives
        <= row_multiset(spark.range(20_000))
    )
    assert len(positives) - entered <= most_absent


@cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


def add_typos(rng, text, alphabet, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "small_scope"), [(0, 0), (1, 0), (2, 0), (2, 50), (3, 0)]
)
def test_edit_distance_join_matches_brute_force(spark, rng, max_edits, small_scope):
    alphabet = "abé\U0001f6d2"
    left = [(rng.choice("xxxy"), word(rng, alphabet, 0, 14)) for _ in range(100)]
    right = [
        (scope, add_typos(rng, text, alphabet, rng.randint(0, 4)))
        for scope, text in left * 2
    ]
    dfs = (
        literal_table(spark, rows, "scope string, text string")
        for rows in (left, right)
    )
    expected = {
        (left_scope, left_text, right_text, edits(left_text, right_text))
        for left_scope, left_text in left
        for right_scope, right_text in right
        if left_scope == right_scope and edits(left_text, right_text) <= max_edits
    }
    assert row_multiset(
        edit_distance_join(*dfs, max_edits, small_scope=small_scope)
    ) == Counter(expected)


def assert_finds_near_texts(spark, left, right, **options):
    dfs = (
        literal_table(spark, rows, "scope string, text string")
        for rows in (left, right)
    )
    expected = {
        (left_scope, left_text, right_text, edits(left_text, right_text))
        for left_scope, left_text in left
        for right_scope, right_text in right
        if None not in (left_scope, left_text, right_text)
        and left_scope == right_scope
        and edits(left_text, right_text) <= 2
    }
    assert expected and row_multiset(edit_distance_join(*dfs, 2, **options)) == Counter(
        expected
    )


@pytest.mark.parametrize("small_scope", [2, 300])
def test_edit_distance_join_skips_nulls_and_deduplicates_repeated_and_empty_strings(
    spark, small_scope
):
    rows = [
        (scope, text)
        for scope in (None, "", "x")
        for text in (None, "", " ", "ab", "abcd", "abcdefg")
    ] * 3
    assert_finds_near_texts(
        spark, rows + [("left only", "ab")] * 5, rows, small_scope=small_scope
    )


def test_edit_distance_join_finds_all_pairs_when_only_some_signatures_are_refined(
    spark, rng, many_tasks
):
    left = [
        ("x", rng.choice(["", "abcd", "abcdabcdab"]) + word(rng, "abcd", 2, 6))
        for _ in range(120)
    ]
    right = [
        (scope, add_typos(rng, text, "abcd", rng.randint(0, 3))) for scope, text in left
    ]
    assert_finds_near_texts(spark, left, right, small_scope=4)


def test_signature_count_is_bounded_when_one_segment_is_selective(
    spark, rng, monkeypatch
):
    signature_dfs = []
    original_signed = edit_distance._signed

    def capture_signatures(*args):
        signature_dfs.append(original_signed(*args))
        return signature_dfs[-1]

    monkeypatch.setattr(edit_distance, "_signed", capture_signatures)
    rows = [("x", word(rng, "abcdefgh", 12, 16)) for _ in range(30)]
    assert_finds_near_texts(spark, rows, rows, small_scope=10)
    assert 0 < sum(df.count() for df in signature_dfs) <= (3 + 19) * len(rows)


def jaccard(one, other):
    left_trigrams, right_trigrams = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (one, other)
    )
    return len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)


def test_jaccard_join_has_exact_scores_and_high_recall_near_threshold(spark, rng):
    alphabet = "abcdefghijklmnop0123"
    left = [word(rng, alphabet, 25, 45) for _ in range(1500)] + ["abc", "aaaaaa"]
    right = [add_typos(rng, text, alphabet, 3) for text in left[:-2]] + ["abc", "aaa"]
    dfs = (
        literal_table(spark, [(text,) for text in texts], "text string")
        for texts in (left, right)
    )
    scores = {
        (a, b): score for a, b, score in jaccard_similarity_join(*dfs, 0.7).collect()
    }
    assert all(score == jaccard(*pair) >= 0.7 for pair, score in scores.items())
    assert scores["abc", "abc"] == scores["aaaaaa", "aaa"] == 1
    borderline_pairs = {
        pair for pair in zip(left, right, strict=True) if 0.7 <= jaccard(*pair) < 0.75
    }
    assert len(borderline_pairs) > 200
    assert len(borderline_pairs & scores.keys()) > 0.95 * len(borderline_pairs)


def test_jaccard_join_bucket_strategies_agree_on_texts_with_common_suffix(spark, rng):
    left = [word(rng, "abcdefgh", 4, 14) + "longcommonending" for _ in range(300)]
    right = [add_typos(rng, text, "abcdefgh", 1) for text in left]
    dfs = [
        literal_table(spark, [(text,) for text in texts], "text string")
        for texts in (left, right)
    ]
    aggregated, joined = (
        row_multiset(jaccard_similarity_join(*dfs, 0.7, crowd=limit))
        for limit in (1_000, 3)
    )
    all_pairs = {
        (left_text, right_text, jaccard(left_text, right_text))
        for left_text in left
        for right_text in right
    }
    expected = Counter(row for row in all_pairs if row[2] >= 0.7)
    assert aggregated == joined <= expected
    assert len(joined) > 0.95 * len(expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark, rng):
    chain = rng.sample(range(200), 200)
    star_edges = [(500, leaf) for leaf in range(501, 700)]
    edges = [*pairwise(chain), *star_edges, (900, 900), (901, 902)] * 2
    labels = connected_components(
        literal_table(spark, edges, "src int, dst int")
    ).collect()
    components = {
        label: {node for node, node_label in labels if node_label == label}
        for _, label in labels
    }
    assert len(labels) == 403
    assert sorted(components.values(), key=min) == [
        set(range(200)),
        set(range(500, 700)),
        {900},
        {901, 902},
    ]


@pytest.fixture
def baskets(rng):
    """Return small baskets that all contain item 'a', plus one basket containing every item."""
    items = [*"bcdefghijklmnopqrstuvwxyzé", "\U0001f6d2", "Ａ"]
    return [
        {"a", *rng.choices(items, range(len(items)), k=rng.randint(0, 7))}
        for _ in range(200)
    ] + [{"a", *items}]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return literal_table(spark, rows, "basket int, item string")


def test_large_basket_pairs_are_distributed_across_tasks(spark):
    pairs_df = cooccurrence.generate_basket_pairs(
        spark.range(2_000).selectExpr("1 AS basket", "id AS number")
    )
    assert largest_task_share(pairs_df, expected_rows=2_000 * 1_999 // 2) < 0.5


@pytest.mark.parametrize("block_items", [3, 256])
def test_top_cooccurring_items_match_brute_force(
    spark, baskets, monkeypatch, block_items
):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", block_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    frequent = [(*pair, count) for pair, count in pair_counts.items() if count >= 4]
    assert row_multiset(
        cooccurrence.top_cooccurring_items(
            make_basket_items(spark, baskets), min_shared=4
        )
    ) == Counter(frequent)

    top_pairs = []
    for item in baskets[-1]:
        ranked = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )
        top_pairs += [
            (item, other, -count, rank + 1)
            for rank, (count, other) in enumerate(ranked[:3])
        ]
    assert row_multiset(
        cooccurrence.top_cooccurring_items(make_basket_items(spark, baskets), top=3)
    ) == Counter(top_pairs)


def test_frequent_itemsets_match_brute_force(spark, baskets):
    subsets = {
        subset
        for basket in baskets[:-1]
        for size in range(2, 9)
        for subset in combinations(sorted(basket), size)
    }
    supports = {
        subset: sum(basket.issuperset(subset) for basket in baskets)
        for subset in subsets
    }
    expected = [(subset, count) for subset, count in supports.items() if count >= 3]
    assert max(len(subset) for subset, _ in expected) >= 5
    actual = frequent_itemsets(make_basket_items(spark, baskets), 3).collect()
    assert Counter((tuple(items), count) for items, count in actual) == Counter(
        expected
    )


@pytest.mark.parametrize("many", [8, 1000])
def test_shared_tokens_are_independent_of_which_side_is_expanded(spark, rng, many):
    left, right = (
        {(rng.choice([0] * 6 + [*range(12)]), rng.randrange(30)) for _ in range(90)}
        for _ in range(2)
    )
    pairs = [(rng.randrange(13), rng.randrange(13)) for _ in range(100)] + [(0, 0)]
    result_df = find_shared_tokens(
        literal_table(spark, pairs, "ours int, theirs int"),
        literal_table(spark, sorted(left), "ours int, token int"),
        literal_table(spark, sorted(right), "theirs int, token int"),
        ["token"],
        many,
    )
    expected = {
        (*pair, token)
        for pair in pairs
        for left_id, token in left
        if left_id == pair[0] and (pair[1], token) in right
    }
    assert row_multiset(result_df) == Counter(expected)
