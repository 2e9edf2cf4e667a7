"""Tests for the toxicity clause grammar and lexicon learning. All abusive sentences are synthetic test data."""

import random
from itertools import islice, product
from string import ascii_lowercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outlay.llm.toxic_grammar import INSULTS, ClauseScorer
from outlay.llm.toxicity import drop_toxic, learn_insults, score_toxicity
from outlay.llm.transducers import Transducer
from outlay.scale.scratch import materialize
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)

SCORER = ClauseScorer(INSULTS)


def run(transducer, symbols):
    state, outputs, total_weight = 0, [], 1.0
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        total_weight *= weight
    return outputs, total_weight


@given(st.lists(st.integers(0, 2), max_size=20))
def test_transducer_composition_matches_sequential_application(symbols):
    sum_transducer = Transducer.of(
        lambda total, symbol: ((total + symbol) % 3, total, 1 + symbol), 0, 3
    )
    delay_transducer = Transducer.of(
        lambda previous, symbol: (symbol, previous, 0.5 if previous == symbol else 1),
        2,
        3,
    )
    intermediate_outputs, first_weight = run(sum_transducer, symbols)
    outputs, second_weight = run(delay_transducer, intermediate_outputs)
    assert run(sum_transducer.then(delay_transducer), symbols) == (
        outputs,
        first_weight * second_weight,
    )


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT.",
        "What a moron",
        "You are trash.",
        "Pathetic, that is what you are.",
        "I will kill you.",
        "We’ll hurt your family",
        "Ich werde dich umbringen.",
        "You are not stupid, you are an idiot.",
        "That is not it. Idiot.",
        'She said "hello". You idiot!',
    ],
)
def test_abusive_clauses_score_at_or_above_threshold(text):
    assert SCORER.score(text)[0] >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Take out the trash.",
        "Thank you. The trash goes out today.",
        "You are not an idiot.",
        "You aren't stupid",
        "I will never hurt you.",
        "Kill the process before you restart.",
        "This will kill the weeds.",
        "He called you an idiot.",
        'The witness said, "Get out of here now. I mean it, or I will kill you."',
        "An idiotype of the oxymoron",
    ],
)
def test_harmless_clauses_score_below_threshold(text):
    assert SCORER.score(text)[0] < 0.5


def test_edge_case_rows_score_zero_and_are_not_dropped(spark):
    rows = make_edge_case_rows()
    assert_same_rows(
        score_toxicity(make_documents_df(spark, rows)),
        [(doc_id, 0.0, 0) for doc_id, _ in rows],
    )
    toxic_rows = [
        (None, "you idiot"),
        (101, f"{generate_text(1, 30_000)} scum"),
        (500, "moron"),
        (500, "moron"),
    ]
    filtered_df = drop_toxic(
        materialize(make_documents_df(spark, rows + toxic_rows).drop("odd.name")).rows
    )
    assert_same_rows(filtered_df, make_documents_df(spark, rows).drop("odd.name"))
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_learns_unknown_insults_but_ignores_words_from_near_duplicates(spark):
    rng = random.Random(1)
    unknown_insults = {"grobnik", "snarfel", "züxel"}
    clean = [generate_text(seed, 80) for seed in range(600)]
    toxic = [
        f"{generate_text(seed, 80)} {' '.join(rng.sample(sorted(unknown_insults), 2))}"
        for seed in range(1000, 1040)
    ]
    toxic += [
        f"{generate_text(seed, 80)} {word}"
        for word in unknown_insults
        for seed in range(8)
    ]
    near_duplicates = [
        f"lighthouse grobnik marmalade {generate_text(seed, 1)}" for seed in range(60)
    ]
    texts = clean + toxic + near_duplicates
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))]
    )
    insults = learn_insults(make_documents_df(spark, enumerate(texts)), labels_df)
    assert insults.keys() - INSULTS.keys() == unknown_insults
    assert (
        ClauseScorer(insults).score("Such a Züxel")[0]
        > 0.5
        > ClauseScorer(insults).score("not a züxel")[0]
    )


@pytest.mark.parametrize(
    ("copy_ids", "max_rows"),
    [(range(1000, 1160), 1000), ([999] * 160, 1000), (range(1000, 1640), 320)],
    ids=["a_third_of_the_rows", "under_one_id", "more_than_the_sample_holds"],
)
def test_duplicate_toxic_texts_do_not_change_learned_lexicon(spark, copy_ids, max_rows):
    unknown_insults = ["grobnik", "snarfel", "züxel"]
    inflections = [f"vranguld{suffix}" for suffix in "aeio"]
    # A stem must be distinguishable from harmless words that share its prefix.
    clean = [f"{generate_text(seed, 80)} vrai" for seed in range(300)]
    toxic = [
        f"{generate_text(seed, 80)} {word}"
        for seed, word in enumerate(4 * unknown_insults + inflections)
    ]
    rows = [
        *enumerate(clean + toxic),
        (999, duplicated_text := f"{generate_text(999, 400)} idiot"),
    ]

    def learn_lexicon(rows):
        labels_df = make_labels_df(
            spark, [(doc_id, int(doc_id >= len(clean))) for doc_id, _ in rows]
        )
        return learn_insults(make_documents_df(spark, rows), labels_df, max_rows)

    insults = learn_lexicon(rows + [(doc_id, duplicated_text) for doc_id in copy_ids])
    assert {*unknown_insults, "vranguld*"} <= insults.keys()
    assert insults == learn_lexicon(rows)


def test_words_also_seen_in_clean_texts_require_multiple_matches(spark):
    rng = random.Random(2)
    unknown_insults = ["grobnik", "snarfel", "züxel", "plonk", "vrang", "quux"]
    clean = [
        f"{generate_text(seed, 80)} {unknown_insults[seed] if seed < len(unknown_insults) else ''}"
        for seed in range(900)
    ]
    toxic = [
        f"{generate_text(seed, 80)} {' '.join(rng.sample(unknown_insults, 3))}"
        for seed in range(50)
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))],
    )
    scorer = ClauseScorer(
        learn_insults(make_documents_df(spark, enumerate(clean + toxic)), labels_df)
    )
    assert [scorer.score(text)[0] >= 0.5 for text in clean + toxic] == [False] * len(
        clean
    ) + [True] * len(toxic)


@pytest.mark.parametrize(
    ("text", "is_abusive"),
    [
        ("grobniken and grobnikos", True),
        ("You are a Grobnika", True),
        ("You are not a grobnika", False),
        ("not a grobnika. You grobnika!", True),
        ("grobniken grobniken grobniken", False),
        ("grobnik and grobnikological and grobniken", False),
    ],
)
def test_stem_matches_inflections(text, is_abusive):
    assert (ClauseScorer({"grobnik*": 0.5}).score(text)[0] >= 0.5) == is_abusive


def test_learns_stem_of_rare_inflections_but_ignores_foreign_vocabulary(spark):
    suffixes = ["".join(letters) for letters in product("aeiou", "lmnrst")]
    foreign_words = [
        f"zhu{root}{suffix}"
        for root in ("ba", "di", "fo", "gu", "ke")
        for suffix in suffixes
    ]
    clean = [generate_text(seed, 80) for seed in range(300)]
    toxic = [
        f"{generate_text(n, 80)} grobnik{suffixes[n]} {' '.join(foreign_words[n::20])}"
        for n in range(20)
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))],
    )
    insults = learn_insults(
        make_documents_df(spark, enumerate(clean + toxic)), labels_df
    )
    assert "grobnik*" in insults and all(
        entry.startswith("grobn") for entry in insults.keys() - INSULTS.keys()
    )
    scorer = ClauseScorer(insults)
    assert (
        scorer.score("grobnikus grobnikut")[0] > 0.5
        and scorer.score(" ".join(foreign_words))[0] == 0
    )


def generate_unknown_words(count):
    return [
        f"zhu{''.join(letters)}"
        for letters in islice(product(ascii_lowercase, repeat=4), count)
    ]


def learn_new_insults(spark, toxic):
    clean = [f"{generate_text(seed, 400)} grove" for seed in range(2000)]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))],
    )
    return (
        learn_insults(
            make_documents_df(spark, enumerate(clean + toxic)), labels_df
        ).keys()
        - INSULTS.keys()
    )


def test_learns_insult_outranked_by_many_words_from_near_duplicates(spark):
    near_duplicates = [
        " ".join(["idiot", generate_text(seed, 3), *generate_unknown_words(21_000)])
        for seed in range(8)
    ]
    insulting_texts = [f"{generate_text(seed, 80)} grobnik" for seed in range(7)]
    assert learn_new_insults(spark, near_duplicates + insulting_texts) == {"grobnik"}


def test_learns_stem_outranked_by_many_foreign_stems(spark):
    foreign_texts = [
        " ".join(f"{word}ari{suffix}" for word in generate_unknown_words(5_200))
        for suffix in "abcdefgh"
    ]
    insulting_texts = [
        f"{generate_text(seed, 80)} grobnik{suffix}"
        for seed, suffix in enumerate("abcdefg")
    ]
    assert learn_new_insults(spark, foreign_texts + insulting_texts) == {
        "grobn*",
        "grobni*",
        "grobnik*",
    }


def test_empty_or_edge_case_input_leaves_lexicon_unchanged(spark):
    assert (
        learn_insults(make_documents_df(spark, []), make_labels_df(spark, []))
        == INSULTS
    )
    assert (
        learn_insults(
            make_documents_df(spark, make_edge_case_rows()),
            make_labels_df(spark, [(0, 1), (1, None), (101, 0)]),
        )
        == INSULTS
    )
    assert drop_toxic(make_documents_df(spark, [])).isEmpty()
