"""Tests for document tokenization and sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from hireloom.llm import encoders, tokens
from hireloom.llm.packing import (
    TournamentTree,
    assemble_sequences,
    choose_group_count,
    pack_pieces,
)
from hireloom.llm.tokens import tokenize_into_pieces, tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_overlapping_documents,
    random_text,
    with_clashing_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"
EDGE_CASE_TEXTS = [
    "It's  ÉTÉ\u00a0e\u0301 \u0301x\u2003 \u2003 ΟΔΟΣ 12,5%... <|endoftext|>done <|endof text|>",
    "\x00 \x1c\x85 😀😀\r\n'S 'll \x7f a\x7f",
    "J\u030c j\u030c Word., word.'s <|ENDOFTEXT|>. a a\x00 "
    + " ".join("x" * size for size in (8, 9, 24, 25, 26, 24)),
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_matches_first_fit_bin_packing(sizes):
    tree = TournamentTree(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


@pytest.mark.parametrize("size", [None, 0, 21])
def test_tournament_tree_rejects_invalid_piece_size(size):
    with pytest.raises(ValueError, match="must be 1 to 20"):
        TournamentTree(20).place(size)


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_concatenated_pieces_match_tokenizer_output(
    spark, monkeypatch, name, word_by_word
):
    monkeypatch.setattr(encoders, "_REMEMBERED_IDS", 2000)
    monkeypatch.setattr(encoders, "_SLOT_BITS", 8)
    monkeypatch.setattr(tokens, "_TEXT_BYTES_PER_CHUNK", 500)
    rows = [
        *make_overlapping_documents(1, 80),
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(1), 50_000)], 1000),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_path(name), 1, 64, word_by_word
    )
    token_ids, token_counts = defaultdict(list), {}
    for doc_id, start, length, token_counts[doc_id], id_bytes in collect_sorted_rows(
        pieces_df
    ):
        assert (
            start == len(token_ids[doc_id]) and 0 < length == len(id_bytes) // 4 <= 64
        )
        token_ids[doc_id] += np.frombuffer(id_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    assert token_ids == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_word_by_word_mode_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            documents(spark, []),
            tokenizer_path("byte_bpe_50k.json"),
            1,
            64,
            word_by_word=True,
        )


def test_sequences_are_contiguous_nearly_full_and_independent_of_partitioning(
    spark, as_on_large_data
):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, min(512, int(rng.lognormvariate(4.5, 1)) + 1))
        for doc_id in range(6000)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint"
    )
    packed_df = pack_pieces(pieces_df, 512, groups=3)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 512
    assert (
        sum(sequence_lengths.values())
        == sum(row[2] for row in rows)
        > 0.995 * 512 * len(sequence_lengths)
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 512, groups=3)
    ) == collect_sorted_rows(packed_df)
    assert collect_sorted_rows(
        pack_pieces(pieces_df, 512, groups=3, seed=1)
    ) != collect_sorted_rows(packed_df)


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    lengths = {1: 7, 2: 7, 3: 4, 4: 2}
    rows = [
        (doc_id, 0, length, np.full(length, doc_id, "<u4").tobytes())
        for doc_id, length in lengths.items()
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pack_pieces(pieces_df, 10, groups=1), 10, pad_id=9)
    )
    assert [
        (offsets, np.frombuffer(ids, "<u4").tolist())
        for _, _, offsets, ids in sequences
    ] == [
        ([0, 7], [1] * 7 + [4, 4, 9]),
        ([0], [2] * 7 + [9, 9, 9]),
        ([0], [3] * 4),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(None, None), (1, "a b"), (1, "a b"), (2, "")])
    )

    def tokenize_and_pack(df):
        pieces_df = tokenize_into_pieces(
            df, tokenizer_path(WORD_TOKENIZER), 1, 4, word_by_word=True
        )
        extra_columns = {"offset": lit("old"), "group_0": create_map(lit(1), lit(2))}
        return pack_pieces(
            with_clashing_columns(pieces_df).withColumns(extra_columns),
            4,
            choose_group_count(df),
        )

    assert collect_sorted_rows(
        tokenize_and_pack(docs_df), "sequence_id", "offset", "doc_id", "length"
    ) == [
        (0, 0, 1, 3),
        (0, 3, None, 1),
        (1, 0, 1, 3),
        (1, 3, 2, 1),
    ]
    assert tokenize_and_pack(docs_df.limit(0)).collect() == []
