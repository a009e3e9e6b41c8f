"""Tests for the queries on the sample tables, checked against Python reference implementations."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hireloom.llm import queries
from hireloom.llm.tokens import tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.test_simhash import reference_simhash, reference_component_labels
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.llm.test_window_dedup import reference_window_dedup


def table(data_dir, name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet")
            .select(columns)
            .to_pydict()
            .values(),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def texts(sample_tables):
    return table(sample_tables, "documents", "doc_id", "text")


def test_benchmark_leaks(spark, sample_tables, texts):
    items = table(sample_tables, "benchmark", "item_id", "text")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_tables), "doc_id", "item_ids"
        )
        == expected
    )


def test_page_texts(spark, sample_tables):
    expected = []
    for page_id, url, page in table(sample_tables, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_tables)) == expected


def test_packing_plan(spark, sample_tables, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER_FILE)))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts
    }
    sequence_lengths = Counter()
    plan_df = queries.packing_plan(spark, sample_tables)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        _,
    ) in plan_df.collect():
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.995 * 2048 * len(sequence_lengths)
    )


def test_embedding_neighbours(spark, sample_tables):
    ids, vectors = map(
        np.array,
        zip(*table(sample_tables, "embeddings", "vec_id", "embedding"), strict=True),
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (ids[q], ids[n])
        for q in np.flatnonzero(ids % 50 == 0)
        for n in np.argsort(-vectors @ vectors[q])[1:6]
    }
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, sample_tables), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.95 * len(ground_truth)


def test_repeated_byte_report(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert collect_sorted_rows(queries.repeated_byte_report(spark, data_dir)) == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_dedup(
            table(data_dir, "documents", "doc_id", "text"), 400
        )
    ]


def test_repeated_passage_report(spark, sample_tables, texts):
    words = {doc_id: text.encode().split() for doc_id, text in texts}
    assert collect_sorted_rows(
        queries.repeated_passage_report(spark, sample_tables)
    ) == [
        (
            doc_id,
            len(words[doc_id]),
            len(words[doc_id]) - len(deduped),
            sha256(b" ".join(deduped)).hexdigest(),
        )
        for doc_id, deduped in reference_window_dedup(words, 20).items()
    ]


def test_texts_without_repeated_lines(spark, sample_tables, texts):
    deduped = reference_window_dedup(
        {doc_id: text.split("\n") for doc_id, text in texts}, 3
    )
    result = queries.texts_without_repeated_lines(spark, sample_tables)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (doc_id, "\n".join(lines)) for doc_id, lines in deduped.items()
    ]


def test_simhash_components(spark, sample_tables, texts):
    ids = [doc_id for doc_id, _ in texts]
    fingerprints = [reference_simhash(text) for _, text in texts]
    expected = zip(
        ids,
        (f"{value % 2**64:016x}" for value in fingerprints),
        reference_component_labels(ids, fingerprints, 2),
        strict=True,
    )
    assert collect_sorted_rows(
        queries.simhash_components(spark, sample_tables)
    ) == list(expected)


def test_license_report(spark, sample_tables, texts):
    phrases = {
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
        "mit": "under the mit license",
    }
    notices = {
        "all-rights-reserved": "all rights reserved",
        "gpl-3": "general public license version 3",
        **phrases,
    }
    expected = []
    for doc_id, text in texts:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        padded = f" {' '.join(words)} "
        matches = re.finditer(f"(?= ({'|'.join(phrases.values())}) )", padded)
        positions = [padded.count(" ", 0, match.start()) for match in matches]
        phrase_labels, labels = (
            ",".join(sorted(n for n in patterns if f" {patterns[n]} " in padded))
            for patterns in (phrases, notices)
        )
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                *position_bounds,
                phrase_labels,
                labels,
                float(bool(labels)),
            )
        )
    assert collect_sorted_rows(queries.license_report(spark, sample_tables)) == expected


# About 1 in 16 sample texts labelled toxic contains no abusive words, so no model can reach an F1 score of 1.
@pytest.mark.parametrize(
    ("scale", "least_f1"),
    [
        ("sf0.01", 0.85),
        ("sf0.1", 0.94),
        pytest.param(
            "sf0.1",
            0.95,
            marks=pytest.mark.xfail(reason="an open target: the model reaches 0.949"),
        ),
    ],
)
def test_toxicity_f1_on_held_out_labels(spark, data_root, scale, least_f1):
    labels = dict(table(data_root / scale, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in queries.toxicity_scores(
        spark, str(data_root / scale)
    ).collect():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1) and predicted == (
            score >= 0.7
        )
        if held_out and doc_id in labels:
            confusion_matrix[labels[doc_id], predicted] += 1
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= least_f1
    )
