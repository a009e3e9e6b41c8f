"""Document tokenization, with token IDs split into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hireloom.llm.encoders import TextEncoder, WordEncoder
from hireloom.llm.sharing import broadcast_with_code
from hireloom.llm.texts import iter_rows, iter_chunks, to_utf8_bytes

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_TEXT_BYTES_PER_CHUNK = 400_000
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise FileNotFoundError(
            f"name the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return Path(folder, name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_length: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token ``end_id``, and split into ``max_length`` pieces plus a remainder.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers. Other input columns are ignored.

    Set ``word_by_word`` if :class:`WordEncoder` supports the tokenizer. It produces the same IDs many times faster.

    Null or empty text yields only the EOS token. Every row is tokenized in full, even if its ID is null or duplicated.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    encoder = (WordEncoder if word_by_word else TextEncoder)(
        Path(tokenizer_file).read_text("utf-8")
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)
    tokenize_partition = partial(
        _tokenize_batches,
        encoder=broadcast_encoder,
        end_id=end_id,
        max_length=max_length,
    )
    return documents.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    # Each task gets one core, but by default the tokenizer starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    eos = np.array([end_id], "<u4")

    def split_into_pieces(doc_id: int | None, token_ids: np.ndarray) -> Iterator[tuple]:
        token_ids = np.concatenate([token_ids, eos], dtype="<u4")
        for start in range(0, len(token_ids), max_length):
            piece = token_ids[start : start + max_length]
            yield doc_id, start, len(piece), len(token_ids), piece.tobytes()

    for rows in iter_chunks(
        iter_rows(batches), _TEXT_BYTES_PER_CHUNK, lambda row: len(row[-1])
    ):
        doc_ids, texts = zip(*rows, strict=True)
        encoded = encoder.value.encode(list(texts))
        *int_columns, piece_bytes = zip(
            *chain.from_iterable(map(split_into_pieces, doc_ids, encoded)), strict=True
        )
        columns = [
            *(pa.array(column, pa.int64()) for column in int_columns),
            pa.array(piece_bytes, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )
