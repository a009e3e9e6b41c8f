"""Exact containment join between templates and text blocks, using prefix filtering (Xiao et al., WWW 2008).

Token ids are ordered from rarest to most common. A block that contains k of a template's n tokens must contain one of
the n - k + 1 rarest, so only those are indexed, and most of a text is never materialized as blocks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np


class Match(NamedTuple):
    """A block of words in the range ``[start, end)`` and the tokens it shares with a template."""

    template: int
    start: int
    end: int
    shared: frozenset[int]
    containment: float


def block_stride(template_length: int) -> int:
    """Return the block stride for a template. Blocks are two strides long, so the template always fits within one."""
    return 1 << (template_length + template_length // 4).bit_length()


class TemplateIndex:
    """Inverted index from prefix tokens to templates, which are given as sequences of token ids."""

    def __init__(
        self, templates: Sequence[Sequence[int]], vocabulary_size: int, threshold: float
    ):
        self._tokens = [sorted(set(template)) for template in templates]
        self._needed = [
            max(1, ceil(threshold * len(tokens) - 1e-9)) for tokens in self._tokens
        ]
        self._postings = defaultdict(lambda: defaultdict(list))
        # The extra last entry handles -1, the id of out-of-vocabulary words.
        self._in_a_prefix = np.zeros(vocabulary_size + 1, bool)
        for template, (tokens, min_overlap) in enumerate(
            zip(self._tokens, self._needed, strict=True)
        ):
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
                self._postings[block_stride(len(templates[template]))][token].append(
                    (template, position)
                )
                self._in_a_prefix[token] = True

    def matches(self, token_ids: np.ndarray) -> Iterator[Match]:
        """Yield every block of a tokenized text that meets the containment threshold for a template."""
        positions = np.flatnonzero(self._in_a_prefix[token_ids])
        prefix_hits = list(
            zip(positions.tolist(), token_ids[positions].tolist(), strict=True)
        )
        for stride, postings in self._postings.items() if prefix_hits else ():
            stride_indices = {
                position // stride
                for position, token in prefix_hits
                if token in postings
            }
            for start in sorted(
                {
                    max(0, i - lookback) * stride
                    for i in stride_indices
                    for lookback in (0, 1)
                }
            ):
                block = token_ids[start : start + 2 * stride].tolist()
                tokens = frozenset(block) - {-1}
                for template in self._candidates(sorted(tokens), postings):
                    if (
                        len(shared := tokens.intersection(self._tokens[template]))
                        >= self._needed[template]
                    ):
                        containment = len(shared) / len(self._tokens[template])
                        yield Match(
                            template, start, start + len(block), shared, containment
                        )

    def _candidates(
        self, block: list[int], postings: dict[int, list[tuple[int, int]]]
    ) -> set[int]:
        overlap, pruned = defaultdict(int), set()
        for block_pos, token in enumerate(block):
            for template, template_pos in postings.get(token, ()):
                min_overlap = self._needed[template]
                # Length filter: the block has too few in-vocabulary tokens to reach the required overlap.
                if len(block) < min_overlap:
                    continue
                # Positional filter: both sets share a sort order, so the shorter suffix bounds the remaining overlap.
                if (
                    overlap[template]
                    + min(
                        len(block) - block_pos,
                        len(self._tokens[template]) - template_pos,
                    )
                    < min_overlap
                ):
                    pruned.add(template)
                overlap[template] += 1
        return overlap.keys() - pruned
