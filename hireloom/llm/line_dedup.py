"""Line-level deduplication using hashes of sliding line windows."""

from pyspark.sql import DataFrame

from hireloom.llm.windows import remove_duplicate_windows


def remove_repeated_lines(
    documents: DataFrame, window: int = 3, report: str = "lines"
) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that duplicates a run starting earlier in the corpus.

    Lines are split on line feeds and compared after stripping ASCII whitespace. Blank lines are not counted, and are
    removed only when they fall between two removed lines. Occurrences are ordered by ``doc_id``, then by position in
    the document. Windows are evaluated on the original input, so first occurrences and isolated common lines are kept.

    Returns all rows and columns, with the retained lines unchanged in ``text``. The ``report`` column holds
    ``n_units`` (lines), ``n_removed`` and the removed line ``ranges``, and overwrites any column of the same name.

    Null, empty and short texts pass through unchanged, and long texts are not truncated. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result; different texts with the same id
    are ordered by hash.
    """
    return remove_duplicate_windows(
        documents, _split_nonblank_lines, _remove_line_ranges, window, report
    )


def _split_nonblank_lines(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.split(b"\n"))))


def _remove_line_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    lines = text.split(b"\n")
    retained_lines = []
    position = 0
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    for start, end in ranges:
        retained_lines += lines[position : nonblank_indices[start]]
        position = nonblank_indices[end - 1] + 1
    return b"\n".join(retained_lines + lines[position:])
