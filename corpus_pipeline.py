"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. See each stage's
operator for how it handles null or empty text, null or duplicate ids, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hireloom.llm.corpus import unique_column_name
from hireloom.llm.decontamination import drop_contaminated
from hireloom.llm.line_dedup import remove_repeated_lines
from hireloom.llm.packing import choose_group_count, pack_pieces
from hireloom.llm.queries import SEQUENCE_TOKENS, toxicity_model, training_pieces
from hireloom.llm.simhash import drop_near_duplicates
from hireloom.llm.toxicity import drop_toxic
from hireloom.scratch import stage
from hireloom.session import build_session
from hireloom.sources.tables import StoredTables


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    tables = StoredTables(spark, sf_dir)
    return drop_toxic(
        docs, toxicity_model(tables.read("documents"), tables.read("labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, update ``n_chars``, and drop documents left blank by the removal."""
    report_col = unique_column_name(docs, "lines")
    n_removed = col(report_col)["n_removed"]
    n_lines = col(report_col)["n_units"]
    deduped = remove_repeated_lines(docs, report=report_col).filter(
        (n_removed == 0) | (n_removed < n_lines)
    )
    return deduped.withColumn(
        "n_chars", when(n_removed > 0, length("text")).otherwise(col("n_chars"))
    ).drop(report_col)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, StoredTables(spark, sf_dir).read("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the pieces with their ids and sequence positions."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS, choose_group_count(docs))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = StoredTables(spark, sf_dir).read("documents")
    *filter_stages, (_, final_transform) = STAGES
    for name, transform in filter_stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return final_transform(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
