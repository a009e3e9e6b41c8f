"""Tests for the containment join, checked against brute force, and the license scan that uses it."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.containment import TemplateIndex, block_stride
from hireloom.llm.license_texts import TEMPLATES
from hireloom.llm.licenses import sort_by_frequency, scan_licenses
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, random_text, with_clashing_columns


def labels_by_id(scan_df):
    return {
        row.doc_id: {block.label for block in row.blocks if not block.outdone}
        for row in scan_df.collect()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 11), min_size=1, max_size=12), max_size=5),
    st.lists(st.integers(-1, 11), max_size=70),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_template_index_matches_brute_force(templates, words, threshold):
    expected = set()
    for template_id, template in enumerate(templates):
        stride = block_stride(len(template))
        for start in range(0, len(words), stride):
            containment = len(
                set(template) & set(words[start : start + 2 * stride])
            ) / len(set(template))
            if containment >= threshold:
                expected.add((template_id, start, containment))
    matches = TemplateIndex(templates, 12, threshold).matches(np.array(words, int))
    assert {
        (match.template, match.start, match.containment) for match in matches
    } == expected


def test_labels_each_template_regardless_of_position(spark):
    rng = random.Random(1)
    cases = list(enumerate(TEMPLATES * 3))
    rows = [
        (
            doc_id,
            f"{random_text(rng, rng.randrange(70))}\n{notice}\n{random_text(rng, 9)}",
        )
        for doc_id, (_, notice) in cases
    ]
    assert labels_by_id(scan_licenses(documents(spark, rows))) == {
        doc_id: {label} for doc_id, (label, _) in cases
    }


def test_detects_rewrapped_and_edited_notices_but_ignores_scattered_words(spark):
    edited = "# REDISTRIBUTION and use in source or binary\n# form, with or without modification, are permitted"
    rows = [
        (1, f"{edited}\n# provided that the following conditions are met:"),
        (
            2,
            f" {random_text(random.Random(2), 20)} ".join(
                ["all", "rights", "reserved"]
            ),
        ),
        (3, "Released under the Tea License"),
    ]
    assert labels_by_id(scan_licenses(documents(spark, rows))) == {
        1: {"bsd"},
        2: set(),
        3: set(),
    }


def test_sorts_tokens_by_corpus_frequency(spark):
    docs_df = documents(spark, [(1, "The mit, THE the"), (2, "mit license the")])
    assert sort_by_frequency(docs_df, [b"the", b"license", b"mit", b"gnu"]) == [
        b"gnu",
        b"license",
        b"mit",
        b"the",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "CC_BY-NC"),
        (2, "CC_BY-NC"),
        (3, "cc by ncé"),
        (4, "x " * 500_000 + "cc by nc"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "n_words", "phrases"
    ) == [
        (None, 0, []),
        (1, 0, []),
        *[(2, 3, [("cc-by-nc", 0)])] * 2,
        (3, 3, []),
        (4, 500_003, [("cc-by-nc", 500_000)]),
    ]
    assert scan_licenses(docs_df.limit(0)).collect() == []
