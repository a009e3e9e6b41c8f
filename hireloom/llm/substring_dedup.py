"""Passage deduplication using Rabin-Karp hashes of sliding word windows."""

from pyspark.sql import DataFrame

from hireloom.llm.windows import remove_duplicate_windows


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, report: str = "passages"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``, then by start
    position. Duplicates are detected against the original input, so the first occurrence of a passage is retained.

    Returns all input rows and columns. If words are removed from a ``text``, the rest are joined with single spaces.
    The column named by ``report`` holds ``n_units`` (word count), ``n_removed`` and the removed word ``ranges``, and
    overwrites any existing column of that name.

    Null, empty and short texts are unchanged, and long texts are not truncated. Null IDs sort last. Rows with the
    same ID and text are treated as one document and get the same result; different texts with the same ID are
    ordered by their hash.
    """
    return remove_duplicate_windows(
        documents, bytes.split, _remove_word_ranges, window, report
    )


def _remove_word_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    words = text.split()
    retained_words = []
    position = 0
    for start, end in ranges:
        retained_words += words[position:start]
        position = end
    return b" ".join(retained_words + words[position:])
