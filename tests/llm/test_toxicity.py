"""Tests for the lexicon automaton, context scoring and model training. All insults are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import toxicity_training
from hireloom.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from hireloom.llm.texts import code_points, case_folding_table
from hireloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, drop_toxic
from hireloom.llm.toxicity_training import train_toxicity
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, random_text, with_clashing_columns

ASCII_FOLDING = case_folding_table()[:128]
MODEL = ToxicityModel(
    [Term("blorp"), Term("snarfhead", edits=2), Term("grib", edits=0, stem=True)]
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def train_model(spark, toxic_texts, clean_texts):
    labels = [1] * len(toxic_texts) + [0] * len(clean_texts)
    return train_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)),
        make_labels_df(spark, enumerate(labels)),
    )


def predict_toxic(spark, model, texts):
    scores = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    )
    return [score >= TOXICITY_THRESHOLD for _, score in scores]


def reference_edit_distance(term, word):
    row = list(range(len(word) + 1))
    for term_char in term.word + "?" * term.stem:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char not in (word_char, "?")),
                )
            )
    return min(row) if term.stem else row[-1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("abc", min_size=1, max_size=6),
            st.just(1),
            st.integers(0, 2),
            st.booleans(),
        )
    ),
    st.lists(st.text("abcd", min_size=1, max_size=8), max_size=20),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms, ASCII_FOLDING)
    word_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])[:-1]
    matches = automaton.look_up(
        automaton.symbols[code_points(" ".join(words) + " ")], word_offsets
    )
    for word, nearest in zip(words, matches.T.tolist(), strict=True):
        candidates = [
            (reference_edit_distance(term, word), i)
            for i, term in enumerate(terms)
            if reference_edit_distance(term, word) <= term.edits
        ]
        assert tuple(nearest) == min(candidates, default=(0, NO_TERM))


def test_flags_misspelled_abuse_but_not_quotations(spark):
    toxic_texts = [
        "You BL0RP!",
        "what a snarfhed, such a blorpp",
        "gribble and gribs",
        "x " * 400_000 + "you snarffheadd",
    ]
    clean_texts = [
        'The sign read "you blorp, you snarfhead" in red.',
        "> you blorp, you snarfhead\nPlease stay polite.",
        "She said blorp and snarfhead are rude words.",
        "One blorp alone.",
        "You have a blur and a crib.",
    ]
    scores = collect_sorted_rows(
        documents(spark, enumerate(toxic_texts + clean_texts)).select(
            "doc_id", MODEL.score("text")
        )
    )
    assert [score >= TOXICITY_THRESHOLD for _, score in scores] == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)


def test_training_learns_terms_and_classifies_held_out_rows(spark):
    rng = random.Random(1)
    insults = [
        "blorp",
        "snarfhead",
        *(f"grib{suffix}" for suffix in "a el on ux is".split()),
    ]
    duplicate_text = f"harmless1 harmless2 {random_text(rng, 30)} blorp snarfhead griba"
    rows = []
    for doc_id in range(900):
        is_toxic = doc_id % 7 == 0
        text = " ".join(
            [
                random_text(rng, 40),
                *(
                    rng.choices(insults, k=3)
                    if is_toxic
                    else rng.choice([["blurp"], []])
                ),
            ]
        )
        rows.append(
            (
                doc_id,
                f"{duplicate_text} {doc_id}" if doc_id % 70 == 0 else text,
                int(is_toxic),
            )
        )
    docs_df = documents(spark, [row[:2] for row in rows])
    train_labels = [(doc_id, is_toxic) for doc_id, _, is_toxic in rows[:600]] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
    ]
    model = train_toxicity(docs_df, make_labels_df(spark, train_labels))
    assert {(term.word, term.edits, term.stem) for term in model.terms} == {
        ("blorp", 0, False),
        ("snarfhead", 2, False),
        ("grib", 0, True),
    }
    retained_ids = collect_sorted_rows(
        drop_toxic(docs_df.filter("doc_id >= 600"), model), "doc_id"
    )
    assert retained_ids == [
        (doc_id,) for doc_id, _, is_toxic in rows[600:] if not is_toxic
    ]


def test_near_duplicates_of_long_toxic_text_do_not_displace_toxic_terms(spark):
    rng = random.Random(2)
    rare_words = [f"{rng.getrandbits(40):010x}" for _ in range(6000)]
    near_duplicates = [
        " ".join(word for word in rare_words if rng.random() > 0.01) + " blorp"
        for _ in range(200)
    ]
    toxic_texts = [f"{random_text(rng, 40)} blorp snarfhead zonk" for _ in range(40)]
    model = train_model(
        spark, near_duplicates + toxic_texts, [random_text(rng, 40) for _ in range(200)]
    )
    assert {term.word for term in model.terms if not term.stem} == {
        "blorp",
        "snarfhead",
        "zonk",
    }
    assert predict_toxic(
        spark,
        model,
        [f"{random_text(rng, 40)} zonk snarfhead zonk", " ".join(rare_words[:40])],
    ) == [True, False]


def test_candidate_page_size_does_not_affect_model(spark, monkeypatch):
    rng = random.Random(3)
    insults = ["blorp", "snarfhead", "zonk", "quib", "wump"]
    toxic_texts = [
        " ".join([random_text(rng, 20), *rng.sample(insults, 3)]) for _ in range(30)
    ]
    clean_texts = [random_text(rng, 20) for _ in range(200)]
    baseline_model = train_model(spark, toxic_texts, clean_texts)
    monkeypatch.setattr(toxicity_training, "_CANDIDATES_PER_PAGE", 2)
    paged_model = train_model(spark, toxic_texts, clean_texts)
    assert {term.word for term in paged_model.terms} == set(insults)
    assert (paged_model.terms, paged_model.coefficients) == (
        baseline_model.terms,
        pytest.approx(baseline_model.coefficients),
    )


def test_long_texts_are_classified_by_content_not_length(spark):
    rng = random.Random(4)

    def make_text(length, term, interval):
        # Replace "tu" (French for "you"), which would make an incidental match next to it score as a directed insult.
        return " ".join(
            f"{random_text(rng, interval - 1).replace('tu', 'ta')} {term}"
            for _ in range(length // interval)
        )

    toxic_texts = [make_text(60, "blorp", 20) for _ in range(60)]
    model = train_model(
        spark,
        toxic_texts,
        [make_text(1000, "blorp", 1000)] + [make_text(60, "", 60) for _ in range(300)],
    )
    for length in (20_000, 200_000):
        clean_text = make_text(length, "blorp", 2000)
        abusive_text = make_text(length, "blorp", 100)
        assert predict_toxic(
            spark, model, [clean_text, abusive_text, f"{clean_text} {toxic_texts[0]}"]
        ) == [False, True, True]


def test_term_support_includes_texts_with_many_stronger_candidates(spark):
    rng = random.Random(5)
    redundant_terms = " ".join(f"{rng.getrandbits(40):010x}" for _ in range(60))
    insults = "blorpblorpblorp snarfheadedness zonkzonkzonk"
    toxic_texts = [
        f"{random_text(rng, 100)} {insults} {redundant_terms if i < 30 else ''}"
        for i in range(50)
    ]
    toxic_texts += [f"{random_text(rng, 100)} {insults} wump" for _ in range(10)] + [
        f"{random_text(rng, 100)} {redundant_terms} wump"
    ]
    clean_texts = [
        f"{random_text(rng, 100)} {redundant_terms if i < 2 else ''}"
        for i in range(400)
    ]
    assert {
        term.word for term in train_model(spark, toxic_texts, clean_texts).terms
    } == {*insults.split(), "wump"}


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "fine"),
        (2, "fine"),
        (2, "you blorp"),
        (None, "you blorp"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_sorted_rows(drop_toxic(docs_df, MODEL)) == collect_sorted_rows(
        docs_df.filter("text is distinct from 'you blorp'")
    )
    untrained_model = train_toxicity(docs_df, make_labels_df(spark, []))
    assert collect_sorted_rows(
        drop_toxic(docs_df, untrained_model)
    ) == collect_sorted_rows(docs_df)
    assert (
        drop_toxic(
            docs_df.limit(0),
            train_toxicity(docs_df.limit(0), make_labels_df(spark, [(1, 1)])),
        ).collect()
        == []
    )
