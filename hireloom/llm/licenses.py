"""Detection of license notices in documents."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hireloom.llm.containment import Match, TemplateIndex
from hireloom.llm.license_texts import PHRASES, TEMPLATES
from hireloom.llm.texts import iter_rows, map_texts, to_utf8_bytes

CONTAINMENT_THRESHOLD = 0.9

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<label:string, start:bigint>>, "
    "blocks array<struct<label:string, template:int, start:bigint, end:bigint, containment:double, outdone:boolean>>"
)

LabeledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, and the ``phrases`` and ``blocks`` matched in ``text``.

    Templates and phrases are (label, text) pairs. Words are runs of ASCII alphanumerics and non-ASCII characters,
    with A-Z lowercased. A phrase matches where its words appear consecutively. A block matches if it contains at
    least the fraction ``containment`` of a template's distinct words, in any order. Blocks overlap by half and ignore
    line breaks. A block is flagged ``outdone`` if a template with a different label matches the same words better.
    For example, an LGPL notice also contains every word of the GPL template, but the LGPL match dominates.

    Null and empty texts have no words, and long texts are not truncated. Each row's result depends only on its text,
    so ids may be null or duplicated. Other input columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    vocabulary = sorted(
        {
            word
            for _, text in (*templates, *phrases)
            for word in _split_words(text.encode())
        }
    )
    word_to_id = {
        word: token_id
        for token_id, word in enumerate(sort_by_frequency(documents, vocabulary))
    }
    scan = map_texts(
        lambda: partial(_scan, word_to_id, templates, phrases, containment),
        _SCAN_SCHEMA,
        to_utf8_bytes("text"),
    )
    return documents.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")


def sort_by_frequency(documents: DataFrame, vocabulary: list[bytes]) -> list[bytes]:
    """Sort the vocabulary by ascending corpus frequency. Each task pre-aggregates to one count per word."""
    word_to_id = {word: token_id for token_id, word in enumerate(vocabulary)}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(word_to_id) + 1, np.int64)
        for (text,) in iter_rows(batches):
            np.add.at(counts, _to_token_ids(text, word_to_id), 1)
        yield pa.record_batch({"word": np.arange(len(word_to_id)), "n": counts[:-1]})

    partial_counts = documents.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_words, "word bigint, n bigint"
    )
    frequencies = dict(
        partial_counts.filter("n > 0").groupBy("word").sum("n").collect()
    )
    return sorted(vocabulary, key=lambda word: frequencies.get(word_to_id[word], 0))


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _to_token_ids(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(numbers.get, _split_words(text), repeat(-1)), np.int64)


def _scan(
    numbers: dict[bytes, int],
    templates: LabeledTexts,
    phrases: LabeledTexts,
    containment: float,
    texts: Iterable[bytes],
) -> Iterator[tuple]:
    def tokenize(license_text: str) -> list[int]:
        return _to_token_ids(license_text.encode(), numbers).tolist()

    index = TemplateIndex(
        [tokenize(license_text) for _, license_text in templates],
        len(numbers),
        containment,
    )
    tokenized_phrases = [
        (label, phrase)
        for label, license_text in phrases
        if (phrase := tokenize(license_text))
    ]
    for text in texts:
        token_ids = _to_token_ids(text, numbers)
        phrase_matches = [
            (label, start)
            for label, phrase in tokenized_phrases
            for start in np.flatnonzero(token_ids == phrase[0]).tolist()
            if token_ids[start : start + len(phrase)].tolist() == phrase
        ]
        matches = sorted(
            index.matches(token_ids), key=lambda match: (match.start, match.template)
        )
        dominated = (
            _find_dominated_matches(matches, [label for label, _ in templates])
            if matches
            else ()
        )
        blocks = [
            (
                templates[m.template][0],
                m.template,
                m.start,
                m.end,
                m.containment,
                m in dominated,
            )
            for m in matches
        ]
        yield len(token_ids), phrase_matches, blocks


def _find_dominated_matches(matches: list[Match], labels: list[str]) -> set[Match]:
    dominated, overlapping = set(), []
    for match in matches:
        overlapping = [other for other in overlapping if other.end > match.start]
        for other in overlapping:
            if labels[other.template] != labels[match.template]:
                dominated.update(
                    a
                    for a, b in ((match, other), (other, match))
                    if _is_better_match(b, a)
                )
        overlapping.append(match)
    return dominated


def _is_better_match(match: Match, other: Match) -> bool:
    return (
        match.shared > other.shared
        or match.shared == other.shared
        and match.containment > other.containment
    )
