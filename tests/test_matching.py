"""Test fuzzy matching against brute-force pairwise comparison on synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, groupby
from unittest.mock import patch

import pytest

from outlay.operators import claims, spellings
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    find_connected_components,
    override_spark_conf,
    make_silver_df,
    collect_tuples,
    values,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_typos(rng, texts, count, alphabet):
    texts = list(texts)
    for _ in range(count):
        text = rng.choice(texts)
        pos = rng.randint(0, len(text))
        texts.append(
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return texts + rng.choices(texts, k=3 * count)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_category_suggestions(spark, max_distance):
    texts = generate_typos(
        random.Random(4),
        ["", "ab", "Travel", "Ground Transport", "é👍é👍é"],
        150,
        "aAbé👍 \t",
    )
    counts = Counter(texts)
    expected = []
    for text, count in counts.items():
        candidates = (
            (-counts[other], other, edit_distance(text.lower(), other.lower()))
            for other in counts
        )
        expected.append(
            (
                text,
                count,
                *min(
                    candidate
                    for candidate in candidates
                    if candidate[2] <= max_distance
                )[1:],
            )
        )

    silver_df = make_silver_df(spark, *({"category": text} for text in [*texts, None]))
    assert_same_rows(
        spellings.suggest_category_spellings(silver_df, max_distance).drop(
            "total_spend"
        ),
        expected,
    )


def test_vendor_clusters(spark):
    rng = random.Random(5)
    names = ["Eastgate", "Öbel & 𐐨o 24", "Northline Rail", "aaaaaaaaa"]
    texts = rng.sample(generate_typos(rng, names, 300, "aAö- 7"), 260)
    counts = Counter([*texts, "", "?", "!"])
    normalized = {
        text: "".join(c for c in text.lower() if c.isalpha() or c.isdecimal())
        for text in counts
    }

    def is_match(left, right):
        return (
            left == right != ""
            or min(len(left), len(right)) >= 8
            and edit_distance(left, right) == 1
        )

    edges = [
        pair
        for pair in combinations(counts, 2)
        if is_match(normalized[pair[0]], normalized[pair[1]])
    ]
    expected = [
        (
            text,
            counts[text],
            min(cluster, key=lambda name: (-counts[name], name)),
            len(cluster),
        )
        for cluster in find_connected_components(
            edges + [(text, text) for text in counts]
        )
        for text in cluster
    ]
    silver_df = make_silver_df(
        spark, *({"vendor": text} for text in [*counts.elements(), None])
    )
    assert_same_rows(
        spellings.cluster_vendor_names(silver_df).drop("cluster_spend"), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_items(spark, threshold):
    rng = random.Random(6)
    vocabulary = [f"wört{number}" for number in range(60)]
    texts = {"", "- -"}
    for size in (1, 2, 3, 4, 5, 8, 9, 10, 14, 25, 40):
        words = rng.sample(vocabulary, size)
        for _ in range(14):
            variant = rng.sample(words, size - rng.randint(0, size // 4))
            variant += rng.sample(vocabulary, rng.randint(0, 2))
            texts.add(
                rng.choice([str.upper, str.lower])(
                    rng.choice([" ", ", ", "_"]).join(variant)
                )
            )

    token_sets = {
        text: {
            "".join(chars)
            for is_word, chars in groupby(text.lower(), str.isalnum)
            if is_word
        }
        for text in texts
    }
    expected = [
        (left, right, float(jaccard))
        for left, right in combinations(
            sorted(text for text in texts if token_sets[text]), 2
        )
        if (
            jaccard := Fraction(
                len(token_sets[left] & token_sets[right]),
                len(token_sets[left] | token_sets[right]),
            )
        )
        >= threshold
    ]
    silver_df = make_silver_df(
        spark, *({"items": text} for text in [*texts, *texts, None])
    )
    assert_same_rows(spellings.find_similar_items(silver_df, threshold), expected)


def test_long_strings_are_compared_without_truncation(spark):
    # Simulate a long free-text comment entered in the item and vendor columns by mistake.
    long_text = " ".join(f"w{number}" for number in range(1500))
    texts = [long_text, long_text + "x", long_text[: len(long_text) // 2]]
    silver_df = make_silver_df(
        spark, *({"items": text, "vendor": text} for text in texts)
    )
    assert collect_tuples(spellings.find_similar_items(silver_df)) == [
        (long_text, long_text + "x", 1499 / 1501)
    ]
    assert sorted(
        values(spellings.cluster_vendor_names(silver_df), "cluster_size")
    ) == [1, 2, 2]


def make_claim(expenseid, day_offset, items="ticket"):
    return {
        "expenseid": expenseid,
        "date": date(2023, 12, 25) + timedelta(day_offset),
        "items": items,
    }


def test_claim_clusters_are_transitive_across_dates_and_reused_ids(spark):
    linked_by_date = [
        make_claim(9, 0),
        make_claim(8, 3),
        make_claim(8, 6),
        make_claim(7, 9),
    ]
    linked_by_reused_id = [
        make_claim(7, 50, "hotel"),
        make_claim(20, 50, "hotel"),
        make_claim(20, 0, "taxi"),
        make_claim(3, 1, "taxi"),
    ]
    unmatched = [
        make_claim(30, 13),
        make_claim(30, 14),
        make_claim(None, 14),
        make_claim(31, 0, None),
        make_claim(32, 0, None),
    ]
    silver_df = make_silver_df(
        spark, *linked_by_date, *linked_by_date, *linked_by_reused_id, *unmatched
    )

    pairs_df = claims.find_duplicate_claim_pairs(silver_df).drop("amount")
    assert sorted(collect_tuples(pairs_df)) == [
        (3, 20, 1),
        (7, 8, 3),
        (7, 20, 0),
        (8, 9, 3),
    ]
    assert sorted(collect_tuples(claims.cluster_duplicate_claims(silver_df))) == [
        (expenseid, 3, 5) for expenseid in (3, 7, 8, 9, 20)
    ]


@pytest.mark.parametrize("max_days", [0, 3, 10])
def test_claims_within_max_days_match_regardless_of_date(spark, max_days):
    rng = random.Random(8)
    # Days are counted from the Unix epoch, so use dates on both sides of it.
    claim_records = [
        (rng.randrange(300), rng.randrange(-20_000, -19_400)) for _ in range(250)
    ]
    min_gap_by_pair = {}
    for (left_id, left_day), (right_id, right_day) in combinations(
        sorted(claim_records), 2
    ):
        if left_id != right_id and (gap_days := abs(left_day - right_day)) <= max_days:
            min_gap_by_pair[left_id, right_id] = min(
                gap_days, min_gap_by_pair.get((left_id, right_id), gap_days)
            )

    silver_df = make_silver_df(
        spark, *(make_claim(*record) for record in claim_records)
    )
    expected_pairs = [(*pair, gap_days) for pair, gap_days in min_gap_by_pair.items()]
    expected_clusters = [
        (member, min(cluster), len(cluster))
        for cluster in find_connected_components(min_gap_by_pair)
        for member in cluster
    ]
    assert_same_rows(
        claims.find_duplicate_claim_pairs(silver_df, max_days).drop("amount"),
        expected_pairs,
    )
    assert_same_rows(
        claims.cluster_duplicate_claims(silver_df, max_days), expected_clusters
    )


@pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_claim_matching_handles_skewed_keys_duplicates_and_nulls(spark, size):
    rng = random.Random(9)
    charges = [
        ("", 5),
        (" ", 5),
        ("Pen", 5),
        ("pen", 5),
        ("pen", 7),
        *((f"item {n}", 1 + n % 9) for n in range(200)),
    ]
    claim_records = [
        (index + rng.randrange(3), rng.randrange(14), items, amount)
        for index, (items, amount) in enumerate(charges)
        for _ in range(rng.randint(1, 6))
    ]
    claim_records += [
        (rng.randrange(1000, 1100), rng.randrange(900), "coffee", 2) for _ in range(200)
    ]
    expected = {}
    for (left_id, left_day, *left_charge), (
        right_id,
        right_day,
        *right_charge,
    ) in combinations(sorted(claim_records), 2):
        if (
            left_id != right_id
            and left_charge == right_charge
            and (gap_days := abs(left_day - right_day)) <= 3
        ):
            min_gap, max_amount = expected.get((left_id, right_id), (gap_days, 0))
            expected[left_id, right_id] = min(min_gap, gap_days), max(
                max_amount, left_charge[1]
            )

    rows = [
        make_claim(*fields) | {"total_cost": Decimal(amount)}
        for *fields, amount in claim_records
    ]
    invalid_overrides = [
        {column: None}
        for column in ("expenseid", "vendor", "items", "date", "total_cost")
    ]
    invalid_overrides += [{"total_cost": Decimal(0)}, {"total_cost": Decimal(-5)}]
    rows += [
        make_claim(expenseid, 0) | override
        for override in invalid_overrides
        for expenseid in (5000, 5001)
    ]
    silver_df = make_silver_df(spark, *rows, *rng.choices(rows, k=len(rows)))
    with override_spark_conf(spark, size):
        pairs = collect_tuples(claims.find_duplicate_claim_pairs(silver_df))
        clusters = collect_tuples(claims.cluster_duplicate_claims(silver_df))
        assert claims.find_duplicate_claim_pairs(make_silver_df(spark)).isEmpty()
    assert sorted(pairs) == sorted((*pair, *match) for pair, match in expected.items())
    assert_same_rows(
        clusters,
        [
            (member, min(cluster), len(cluster))
            for cluster in find_connected_components(expected)
            for member in cluster
        ],
    )


def test_lookup_table_contains_only_hot_keys_regardless_of_match_count(spark):
    duplicate_claims = [
        make_claim(number, number % 2, f"item {number // 2}") for number in range(4000)
    ]
    silver_df = make_silver_df(
        spark, *duplicate_claims, *[make_claim(-1, 0, "coffee")] * 1000
    )
    with (
        patch.object(
            claims, "lookup_join", wraps=claims.lookup_join
        ) as lookup_join_spy,
        patch.object(claims, "tiled_join", wraps=claims.tiled_join) as tiled_join_spy,
    ):
        assert claims.find_duplicate_claim_pairs(silver_df).count() == 2000
    assert {call.args[1].row_count for call in lookup_join_spy.call_args_list} == {1}
    assert tiled_join_spy.call_args.args[0].count() == len(duplicate_claims) + 1


def test_hot_key_forms_one_cluster_without_enumerating_pairs(spark):
    silver_df = spark.range(200_000).selectExpr(
        "id AS expenseid",
        "'v' AS vendor",
        "'i' AS items",
        "5.00 AS total_cost",
        "DATE '2024-01-01' + int(id % 3) AS date",
    )
    assert collect_tuples(
        claims.cluster_duplicate_claims(silver_df)
        .groupBy("group_id", "group_size")
        .count()
    ) == [(0, 200_000, 200_000)]
