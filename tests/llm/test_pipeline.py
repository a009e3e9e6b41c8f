"""Tests for the pipeline from raw documents to packed sequences. All texts, toxic terms and questions are synthetic."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hireloom.scratch import stage
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, random_text, with_clashing_columns

QUESTION = "Which river flows through the capital of the northern province, and why does it freeze?"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    lines = "\n".join(random_text(rng, 10) for _ in range(3))
    long_line = random_text(rng, 20_000)
    rows = [
        (doc_id, random_text(rng, 30) + " blorp snarf" * (doc_id % 5 == 0))
        for doc_id in range(100, 200)
    ]
    rows += [
        (1, lines),
        (2, lines),
        (3, f"own line\n{lines}"),
        (4, long_line),
        (5, f"{long_line} more"),
    ]
    rows += [
        (6, f"Quiz: {QUESTION.replace('why', 'how')}"),
        (7, None),
        (8, ""),
        (None, "no id"),
        *[(9, "twice")] * 2,
    ]
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("bigint"),
    }
    documents(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.range(100, 200).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tables):
    docs_df = with_clashing_columns(spark.read.parquet(f"{tables}/documents.parquet"))
    dropped_ids = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, tables), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs_df = output_df
    assert dropped_ids == {
        "toxicity": list(range(100, 200, 5)),
        "line_dedup": [2],
        "simhash_near_dedup": [5, 8, 9],
        "decontamination": [6],
    }
    assert collect_sorted_rows(
        docs_df.filter("doc_id in (3, 7)"), "text", "n_chars"
    ) == [(None, None), ("own line", 8)]
    assert set(
        collect_sorted_rows(corpus_pipeline.pack(spark, docs_df, tables), "doc_id")
    ) == set(collect_sorted_rows(docs_df, "doc_id"))


def test_empty_input_produces_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
