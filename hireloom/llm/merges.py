"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

import numpy as np

_NO_MERGE = 1 << 30


class MergeTable:
    """Merge rules of a byte-level BPE model with an end-of-word suffix, loaded from its tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        # Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_chars = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self._inner = np.array([vocabulary[character] for character in byte_chars])
        self._final = np.array(
            [
                vocabulary[character + model["end_of_word_suffix"]]
                for character in byte_chars
            ]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._pairs, self._ranks = np.unique(pairs, return_index=True)
        self._merged = np.array([vocabulary[left + right] for left, right in merges])

    def encode(
        self, word_bytes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the concatenated bytes of non-empty words, returning token ids and the token count per word.

        Each iteration merges the lowest-ranked pair in every word.
        """
        lengths, ends = lengths.copy(), np.cumsum(lengths)
        ids = self._inner.take(word_bytes)
        ids[ends - 1] = self._final.take(word_bytes[ends - 1])
        # No merge starts with an end-of-word token, so merges never cross word boundaries.
        ranks = self._rank_at(ids, np.arange(len(ids)))
        while len(ids):
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), np.cumsum(lengths) - lengths
            )
            active_words = np.flatnonzero(best_merges >> 32 != _NO_MERGE)
            if not len(active_words):
                break
            positions = best_merges[active_words] & 0xFFFFFFFF
            ids[positions] = self._merged.take(best_merges[active_words] >> 32)
            keep_mask = np.ones(len(ids), bool)
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            ids = ids.take(keep_indices)
            ranks = ranks.take(keep_indices)
            lengths[active_words] -= 1
            positions -= np.arange(len(positions))
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank_at(ids, changed)
        return ids, lengths

    def _rank_at(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = ids.take(positions) << 32 | ids.take(positions + 1, mode="wrap")
        indices = np.searchsorted(self._pairs[:-1], pairs)
        return np.where(
            self._pairs.take(indices) == pairs, self._ranks.take(indices), _NO_MERGE
        )
