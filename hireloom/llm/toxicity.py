"""Toxicity scoring based on lexicon matches and their surrounding context."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from hireloom.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from hireloom.llm.texts import (
    code_points,
    case_folding_table,
    iter_chunks,
    map_texts,
    to_utf8_bytes,
)

TOXICITY_THRESHOLD = 0.7
CONTEXT_WORDS = 5
# Match scores are summed over a sliding window of WINDOW_WORDS; the document-level rate is per RATE_WORDS words.
WINDOW_WORDS, RATE_WORDS = 50, 1000

# Multipliers applied to a term's weight per edit and for each type of context.
_PER_EDIT = 0.9
_QUOTED = 0.25
_REPORTED = 0.5
_ADDRESSED = 2.0
# Reported-speech and second-person markers in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = set(
    "said says wrote writes quoted quote called calling word words term insult slur "
    "sagte schrieb nannte zitat wort begriff dit écrit traité mot terme dijo escribió llamó palabra término".split()
)
_SECOND_PERSON_WORDS = set(
    "you your yourself u ur du dich dir dein tu toi vous tú eres usted".split()
)
_QUOTATION = re.compile(
    r"""(?<!\w)"[^"\n]*"|(?<!\w)'[^'\n]*'(?!\w)|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*""",
    re.M,
)
_TEXT_BYTES_PER_CHUNK = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model that scores toxicity from weighted lexicon matches.

    With the default ``coefficients``, one term addressed to the reader reaches the threshold. So do two terms in a
    neutral context, if they fall in the same window or occur at a rate of two per ``RATE_WORDS`` words.
    """

    terms: Sequence[Term]
    coefficients: tuple[float, float, float] = (-3.0, 2.5, 1.0)

    def features(self, text: Column | str) -> Column:
        """Return the vector [1, peak match score over ``WINDOW_WORDS`` words, match score per ``RATE_WORDS`` words].

        This keeps long texts from accumulating incidental matches or diluting a toxic passage. Texts shorter than
        ``RATE_WORDS`` are treated as that long, since one match in a few words gives an unreliable rate.
        """
        terms = self.terms
        return map_texts(
            lambda: _FeatureExtractor(terms).features,
            "array<double>",
            to_utf8_bytes(text),
        )

    def score(self, text: Column | str) -> Column:
        """Score each full text independently, from 0 to 1. Null and empty texts score the same as unmatched texts."""
        terms = self.terms
        coefficients = np.array(self.coefficients)

        def make_scorer():
            extractor = _FeatureExtractor(terms)
            return lambda texts: logistic(
                np.reshape(list(extractor.features(texts)), (-1, 3)) @ coefficients
            )

        return map_texts(make_scorer, "double", to_utf8_bytes(text))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents whose ``text`` scores below ``threshold``, with their columns unchanged.

    No other column is read, so IDs may be null or duplicated.
    """
    return documents.filter(model.score("text") < threshold)


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _FeatureExtractor:
    def __init__(self, terms: Sequence[Term]):
        self._weights = np.array([term.weight for term in terms])
        self._automaton = LexiconAutomaton(terms, case_folding_table())

    def features(self, texts: Iterable[bytes]) -> Iterator[list[float]]:
        for chunk in iter_chunks(texts, _TEXT_BYTES_PER_CHUNK):
            decoded = [f"{text.decode(errors='replace')}\n" for text in chunk]
            text_offsets = np.cumsum([0, *map(len, decoded)])
            joined = "".join(decoded)
            symbols = self._automaton.symbols.take(code_points(joined))
            word_spans = np.flatnonzero(np.diff(symbols != 0, prepend=False)).reshape(
                -1, 2
            )
            edit_counts, term_ids = self._automaton.look_up(symbols, word_spans[:, 0])
            matches = np.flatnonzero(term_ids != NO_TERM)
            match_weights = (
                self._weights[term_ids[matches]] * _PER_EDIT ** edit_counts[matches]
            )

            word_offsets = np.searchsorted(word_spans[:, 0], text_offsets)
            match_offsets = np.searchsorted(matches, word_offsets)
            peak, total = np.zeros((2, len(chunk)))
            for row in np.flatnonzero(np.diff(match_offsets)):
                row_slice = slice(match_offsets[row], match_offsets[row + 1])
                row_spans = (
                    word_spans[word_offsets[row] : word_offsets[row + 1]]
                    - text_offsets[row]
                )
                match_scores = match_weights[row_slice] * list(
                    _context_factors(
                        decoded[row], row_spans, matches[row_slice] - word_offsets[row]
                    )
                )
                prefix_sums = np.append(0, np.cumsum(match_scores))
                window_ends = np.searchsorted(
                    matches[row_slice], matches[row_slice] + WINDOW_WORDS
                )
                peak[row], total[row] = (
                    prefix_sums[window_ends] - prefix_sums[:-1]
                ).max(), prefix_sums[-1]
            rate = total / np.maximum(np.diff(word_offsets) / RATE_WORDS, 1)
            yield from np.column_stack([np.ones(len(chunk)), peak, rate]).tolist()


def _context_factors(
    text: str, word_spans: np.ndarray, matches: np.ndarray
) -> Iterator[float]:
    """Yield a weight multiplier per match: lower in quotations or reported speech, higher if aimed at the reader."""
    quote_boundaries = [
        boundary
        for quotation in _QUOTATION.finditer(text)
        for boundary in quotation.span()
    ]
    for word_idx, boundaries_before in zip(
        matches,
        np.searchsorted(quote_boundaries, word_spans[matches, 0], "right"),
        strict=True,
    ):
        context_spans = word_spans[
            max(0, word_idx - CONTEXT_WORDS) : word_idx + CONTEXT_WORDS + 1
        ].tolist()
        context_words = {text[start:end].lower() for start, end in context_spans}
        factor = (_QUOTED if boundaries_before % 2 else 1) * (
            _REPORTED if context_words & _REPORTED_SPEECH_WORDS else 1
        )
        yield (
            _ADDRESSED
            if factor == 1 and context_words & _SECOND_PERSON_WORDS
            else factor
        )
