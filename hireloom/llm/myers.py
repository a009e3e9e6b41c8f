"""Bit-parallel edit distance for approximate substring matching (Myers, JACM 1999)."""

from collections.abc import Iterable

import numpy as np


def min_substring_distance(match_masks: Iterable, length):
    """Return the minimum edit distance between a pattern and any substring of a text.

    ``match_masks`` yields a bitmask of matching pattern positions for each text character. Masks are integers for a
    single pattern of any ``length``, or uint64 arrays to compare many short patterns at once.
    """
    last_bit = length - 1
    full_mask = (1 << last_bit) - 1 | 1 << last_bit
    vertical_pos = full_mask
    vertical_neg = full_mask ^ full_mask
    distance = length
    distances = [distance]
    for match_mask in match_masks:
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | (diagonal_zero | vertical_pos) ^ full_mask
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos >> last_bit & 1)
            - (horizontal_neg >> last_bit & 1)
        )
        distances.append(distance)
        horizontal_pos <<= 1
        vertical_pos = (
            horizontal_neg << 1 | (diagonal_zero | horizontal_pos) ^ full_mask
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return np.min(distances, axis=0)


def position_bitmasks(pattern: str) -> dict[str, int]:
    """Map each character in a pattern to a bitmask of its positions."""
    masks = dict.fromkeys(pattern, 0)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks
