"""Test benchmark passage matching against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from outlay.llm.decontamination import (
    MatchConfig,
    build_block_index,
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
    join_within_radius,
)
from outlay.scale.scratch import materialize
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    override_spark_conf,
    make_df_from_columns,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_df_with_clashing_columns,
)

INSTRUCTION = "answer the following question with one single word"
SHORT = generate_text(901, 14)
LONG = generate_text(902, 70)
BENCHMARK_ITEMS = [
    (1, SHORT),
    (2, LONG),
    (3, f"{LONG}!"),
    (4, f"{INSTRUCTION} {generate_text(903, 20)}"),
    (5, f"{INSTRUCTION} {generate_text(904, 20)}"),
    (None, "tic tac toe " * 6),
    (1, SHORT),
    (7, "too few words"),
    (8, None),
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return make_df_with_clashing_columns(
        spark, rows, item_id=pa.int64(), text=pa.string()
    )


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return tuple(zip(*(words[offset:] for offset in range(5))))


def find_matching_passages(rows):
    item_frequency = Counter(
        shingle
        for item in {extract_shingles(text) for _, text in BENCHMARK_ITEMS}
        for shingle in set(item)
    )

    def compute_weighted_jaccard(window, item):
        intersection_weight, union_weight = (
            sum(
                count / (item_frequency[shingle] or 1)
                for shingle, count in multiset.items()
            )
            for multiset in (
                Counter(window) & Counter(item),
                Counter(window) | Counter(item),
            )
        )
        return round(intersection_weight / union_weight, 9)

    for doc_id, text in set(rows):
        doc_shingles = extract_shingles(text)
        for item_id, item in {
            (item_id, extract_shingles(text)) for item_id, text in BENCHMARK_ITEMS
        }:
            if length := min(len(doc_shingles), len(item)):
                scores = [
                    compute_weighted_jaccard(doc_shingles[start : start + length], item)
                    for start in range(len(doc_shingles) - length + 1)
                ]
                if max(scores) >= 0.8:
                    yield doc_id, item_id, max(scores), scores.index(
                        max(scores)
                    ), length + 4


def replace_words(text, *positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_passages_match_brute_force_search(spark, size):
    texts = [
        *(
            f"{generate_text(num_words, num_words)} {LONG} {generate_text(1, 9)}"
            for num_words in (0, 1, 65, 66, 67, 131, 200)
        ),
        f"{generate_text(2, 190)} {SHORT}",
        f"{SHORT.replace(' ', ', ').replace('k', 'K')}\n{generate_text(3, 30)} {SHORT}",
        f"{generate_text(4, 50)} {replace_words(LONG, 30)} {generate_text(5, 50)}",
        f"{generate_text(6, 50)} {replace_words(LONG, 20, 40)} {generate_text(7, 50)}",
        f"{generate_text(8, 50)} {replace_words(SHORT, 0)}",
        " ".join(SHORT.split()[:-2]),
        " ".join(SHORT.split()[:-3]),
        f"{INSTRUCTION} {generate_text(9, 20)}",
        f"{generate_text(10, 5)} {replace_words(BENCHMARK_ITEMS[3][1], 1)} {'tic tac toe ' * 30}",
        "too few words",
        *EDGE_CASE_TEXTS[:-2],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, generate_text(11, 99)), (None, SHORT)]
    expected = list(find_matching_passages(rows))
    assert {0.8, 1.0} < {row[2] for row in expected}
    with override_spark_conf(spark, size):
        matches_df = find_benchmark_passages(
            make_documents_df(spark, rows), make_benchmark_df(spark)
        )
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
        )
        assert_same_rows(matches_df.drop("text_hash"), expected)


def test_item_under_49_words_does_not_match_when_middle_word_changes(spark):
    items = [(num_words, generate_text(num_words, num_words)) for num_words in (48, 49)]
    texts = [text for _, item in items for text in (item, replace_words(item, 24))]
    matches_df = find_benchmark_passages(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity"),
        [(0, 48, 1.0), (2, 49, 1.0), (3, 49, 0.8)],
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, blocks=4)])
def test_block_index_matches_each_fingerprint_within_radius_once(spark, matching):
    rng = random.Random(1)
    item_fingerprint = -0x1234_5678_9ABC_DEF0
    distances = [matching.radius + rng.randint(-2, 1) for _ in range(400)]
    evenly_spaced_bits = [bit * 64 // matching.radius for bit in range(matching.radius)]
    bit_flips = [
        evenly_spaced_bits,
        *(rng.sample(range(64), distance) for distance in distances),
    ]
    fingerprints = [
        item_fingerprint ^ sum(-(2**63) if bit == 63 else 2**bit for bit in bits)
        for bits in bit_flips
    ]
    index = materialize(
        build_block_index(
            make_df_from_columns(
                spark, item=[1, 2], size=[9, 10], fingerprint=[item_fingerprint] * 2
            ),
            matching,
        )
    )
    matches_df = join_within_radius(
        make_df_from_columns(
            spark, size=[9] * len(fingerprints), fingerprint=fingerprints
        ),
        index,
        matching,
    )
    expected = [
        (1, fingerprint)
        for fingerprint, bits in zip(fingerprints, bit_flips)
        if len(bits) <= matching.radius
    ]
    assert_same_rows(matches_df.select("item", "fingerprint"), expected)


def test_keeps_clean_edge_case_rows_and_detects_long_item_at_end_of_long_text(spark):
    long_item = generate_text(905, 400)
    contaminated_rows = [
        (100, f"{generate_text(1, 30_000)} {long_item}"),
        (None, SHORT),
        (101, LONG),
        (101, LONG),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, make_edge_case_rows() + contaminated_rows),
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, (9, long_item)]),
    )
    assert_same_rows(clean_df, make_documents_df(spark, make_edge_case_rows()))


def test_handles_empty_inputs(spark):
    assert_same_rows(
        flag_contaminated(
            make_documents_df(spark, [(1, LONG)]), make_benchmark_df(spark, [])
        ),
        [(1, False, 0, 0.0)],
    )
    assert drop_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
