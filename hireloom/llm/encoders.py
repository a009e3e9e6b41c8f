"""Turning UTF-8 texts into token ids inside a task."""

import json
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hireloom.llm.arrays import expand_ranges
from hireloom.llm.merges import MergeTable

# The words that a worker remembers take 32 MB, and their ids at most as much.
_SLOT_BITS = 20
_REMEMBERED_IDS = 8_000_000
_KEY_LANES = 3
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = b" \x7f "
# Small letters of Latin-1, in UTF-8. A tokenizer has nothing to normalise or split in a word of them.
_PLAIN_WORD = r"^(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF]){1,32}$"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


class WordEncoder(TextEncoder):
    """Puts texts together from the remembered ids of their words, and encodes only the new words.

    This is for byte-level BPE with word ends that ignores case and white space and keeps letters apart from
    punctuation. The memory is a direct-mapped table, so that all words of a chunk are looked up at once. A slot holds a
    word's own bytes and where its ids are; a longer word than fits there is encoded each time. New words of plain
    letters get the tokenizer's merges directly, and all others go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._divider, whole, *words = super().encode(
            [_WORD_SEPARATOR, b"Ab,\n cd.", b"ab", b",", b"cd", b"."]
        )
        model = json.loads(definition)["model"]
        if not model.get("end_of_word_suffix") or not np.array_equal(
            whole, np.concatenate(words)
        ):
            raise ValueError("this tokenizer cannot be applied word by word")
        self._merges = MergeTable(model)
        self._slots = None
        self._ids = array("I")

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._slots is None or len(self._ids) > _REMEMBERED_IDS:
            self._slots, self._ids = np.zeros(
                (1 << _SLOT_BITS, _KEY_LANES + 1), np.uint64
            ), array("I")
        text = np.frombuffer(
            bytearray(b" ").join([b"", *texts, b" " * 8 * _KEY_LANES]), np.uint8
        )
        starts, lengths = _normalize_and_split(text)
        keys, slots = _compute_keys_and_slots(text, starts, lengths)
        *known_keys, places = self._slots.take(slots, axis=0).T
        fits = lengths <= 8 * _KEY_LANES
        differs = np.any(
            [known != key for known, key in zip(known_keys, keys, strict=True)], axis=0
        )
        new = np.flatnonzero(~fits | differs)
        if len(new):
            places[new] = self._learn(
                text[expand_ranges(starts[new], lengths[new])], lengths[new]
            )
            new = new[fits[new]]
            used, one_each = np.unique(slots[new], return_index=True)
            self._slots[used] = np.column_stack(
                [column[new[one_each]] for column in (*keys, places)]
            )

        firsts = places.view(np.int64) >> 32
        counts = places.view(np.int64) & 0xFFFFFFFF
        words_before = np.searchsorted(
            starts, np.cumsum([len(own) + 1 for own in texts[:-1]])
        )
        ids = np.frombuffer(self._ids, np.uint32).take(expand_ranges(firsts, counts))
        return np.split(ids, np.append(0, np.cumsum(counts))[words_before])

    def _learn(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode words and keep their ids. Returns for each word where they start, and below that how many they are."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(lengths))),
            pa.py_buffer(letters),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = words.dictionary.filter(is_plain)
        places = np.empty(len(is_plain), np.int64)
        sizes = pc.binary_length(plain).to_numpy()
        ids, counts = self._merges.encode(
            np.frombuffer(plain.buffers()[2], np.uint8, sizes.sum()), sizes
        )
        places[is_plain] = self._keep(ids, np.cumsum(counts) - counts, counts)
        if not is_plain.all():
            ids, dividers = self._encode_divided(
                words.dictionary.filter(~is_plain).to_pylist()
            )
            firsts = np.append(0, dividers[:-1] + 1)
            places[~is_plain] = self._keep(ids, firsts, dividers - firsts)
        return places[words.indices.to_numpy()]

    def _keep(
        self, ids: np.ndarray, firsts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        places = (len(self._ids) + firsts) << 32 | counts
        self._ids.frombytes(ids.astype(np.uint32).tobytes())
        return places

    def _encode_divided(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with one divider after each, and where the dividers are. Many words share a call."""
        joined = [
            _WORD_SEPARATOR.join(some) + _WORD_SEPARATOR
            for some in batched(words, _WORDS_PER_CALL)
        ]
        ids = np.concatenate(super().encode(joined))
        if len(self._divider) == 1 and len(
            dividers := np.flatnonzero(ids == self._divider)
        ) == len(words):
            return ids, dividers
        # Some word has the divider's id in it.
        singly = [np.pad(own, (0, 1)) for own in super().encode(words)]
        return np.concatenate(singly), np.cumsum(list(map(len, singly))) - 1


def _normalize_and_split(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the words. To make them fewer, ``Word.`` is changed into ``word`` and ``.``."""
    blank = (text == ord(" ")) | (text - ord("\t") < 5)
    letter = (text | 32) - ord("a") < 26
    cuts = letter[:-1] & ((text[1:] == ord(".")) | (text[1:] == ord(",")))
    starts = np.flatnonzero(cuts | (blank[:-1] > blank[1:])) + 1
    ends = np.flatnonzero(cuts | (blank[:-1] < blank[1:])) + 1
    text[starts.compress(letter.take(starts) & letter.take(starts + 1))] |= 32
    return starts, ends - starts


def _compute_keys_and_slots(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Each word's first bytes in lanes of eight. They are taken relative to the space, so that only padding is zero."""
    lanes = np.ndarray(len(text) - 7, "<u8", text ^ ord(" "), strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    keys, mixed = [], np.zeros(len(starts), np.uint64)
    for offset in range(0, 8 * _KEY_LANES, 8):
        keys.append(np.zeros(len(starts), np.uint64))
        reaching = np.flatnonzero(lengths > offset) if offset else slice(None)
        keys[-1][reaching] = lanes[starts[reaching] + offset] & masks.take(
            lengths[reaching] - offset, mode="clip"
        )
        mixed = (mixed >> 32 ^ mixed ^ keys[-1]) * _HASH_MULTIPLIER
    return keys, (mixed >> 64 - _SLOT_BITS).view(np.int64)
