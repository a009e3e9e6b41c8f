"""Document keys for joining findings back to the right text after a shuffle."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, octet_length

from hireloom.llm.texts import to_utf8_bytes
from hireloom.operators.sparse_join import SparseSide

DOCUMENT_KEY = ["rank", "variant"]

_MAX_RANK = 2**63 - 1


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any in ``df``, compared case-insensitively."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with ``doc_id`` and ``text`` columns, plus statistics computed in one pass.

    Each row is keyed by ``rank``, its id with nulls ordered last, and ``variant``, which distinguishes different texts
    that share an id. When ids are unique, the variant is a constant 0 and adds no shuffle overhead.
    """

    documents: DataFrame
    text_bytes: int
    ids_are_unique: bool

    @classmethod
    def measure(cls, documents: DataFrame) -> "Corpus":
        text_bytes, ids_are_unique = documents.agg(
            F.sum(octet_length("text")), count_distinct("doc_id") == F.count("*")
        ).first()
        return cls(documents, text_bytes or 0, ids_are_unique)

    def texts(self) -> DataFrame:
        """Return the ``rank``, ``variant`` and UTF-8 encoded ``text`` of each row."""
        return self.documents.select(*self._address(), to_utf8_bytes("text")).toDF(
            *DOCUMENT_KEY, "text"
        )

    def with_findings(
        self, findings_df: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, str]:
        """Aggregate findings by key and left-join them to the documents. Return the result and the new column name."""
        return self.with_finding(findings_df.groupBy(*DOCUMENT_KEY).agg(agg_expr))

    def with_finding(self, findings_df: DataFrame) -> tuple[DataFrame, str]:
        """Like :meth:`with_findings`, for input that has unique document keys followed by one value column."""
        keyed_df, key_cols, result_col = self._addressed()
        # A shuffle hash join streams the documents; a sort-merge join would have to sort them.
        summaries_df = findings_df.toDF(*key_cols, result_col).hint("shuffle_hash")
        return keyed_df.join(summaries_df, key_cols, "left").drop(*key_cols), result_col

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Drop documents whose key is in ``excluded_df``. If it is small, the remaining documents are not shuffled."""
        keyed_df, key_cols, flag_col = self._addressed()
        flags = SparseSide.stage(
            excluded_df.select(*DOCUMENT_KEY, lit(True))
            .distinct()
            .toDF(*key_cols, flag_col),
            "unwanted",
        )
        return (
            flags.add_to(keyed_df, key_cols, flag_col)
            .filter(col(flag_col).isNull())
            .drop(*key_cols, flag_col)
        )

    def _addressed(self) -> tuple[DataFrame, list[str], str]:
        """Return the documents with key columns added, the key column names, and one unused column name."""
        *key_cols, result_col = (
            unique_column_name(self.documents, prefix)
            for prefix in (*DOCUMENT_KEY, "found")
        )
        return (
            self.documents.withColumns(
                dict(zip(key_cols, self._address(), strict=True))
            ),
            key_cols,
            result_col,
        )

    def _address(self) -> tuple[Column, Column]:
        rank = coalesce(col("doc_id").cast("bigint"), lit(_MAX_RANK))
        return rank, lit(0) if self.ids_are_unique else F.hash("text")
