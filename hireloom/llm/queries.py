"""Queries that run each operator over its full input table in a table directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from hireloom.llm.decontamination import find_leaks
from hireloom.llm.licenses import scan_licenses
from hireloom.llm.line_dedup import remove_repeated_lines
from hireloom.llm.neighbours import nearest_neighbours
from hireloom.llm.packing import choose_group_count, pack_pieces
from hireloom.llm.simhash import near_duplicate_groups
from hireloom.llm.style_tree import extract_main_text
from hireloom.llm.substring_dedup import remove_repeated_passages
from hireloom.llm.suffix_dedup import remove_repeated_bytes
from hireloom.llm.tokens import tokenize_into_pieces, tokenizer_path
from hireloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from hireloom.llm.toxicity_training import train_toxicity
from hireloom.sources.tables import StoredTables

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to at most 10% of an item's letters."""
    stored = StoredTables(spark, tables)
    return find_leaks(
        stored.read("documents").select("doc_id", "text"), stored.read("benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.distance").alias("min_distance"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the main text of each web page with its character count."""
    texts = extract_main_text(StoredTables(spark, tables).read("pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def training_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, each with an ``ids_crc32`` checksum."""
    tokenizer = tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    pieces = tokenize_into_pieces(
        documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS, word_by_word=True
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_plan(
    spark: SparkSession, tables: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 2,048-token sequence."""
    documents = StoredTables(spark, tables).read("documents")
    pieces = training_pieces(documents, tokenizer_folder).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS, choose_group_count(documents))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = StoredTables(spark, tables).read("embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def repeated_byte_report(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all copies of repeated 400-byte substrings; report counts and a hash of the remainder per document."""
    return remove_repeated_bytes(StoredTables(spark, tables).read("documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen 20-word passages; report word counts and a hash of the remainder per document."""
    documents = StoredTables(spark, tables).read("documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return remove_repeated_passages(documents).select(
        "doc_id",
        col("passages.n_units").alias("n_words"),
        "passages.n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report the number of lines removed."""
    return remove_repeated_lines(
        StoredTables(spark, tables).read("documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        col("lines.n_units").alias("n_lines"),
        "lines.n_removed",
        size("lines.ranges").cast("bigint").alias("n_spans"),
    )


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(StoredTables(spark, tables).read("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report license phrase positions, all detected licenses and the best containment score for each document."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_labels = col("phrases.label")
    template_labels = F.filter("blocks", lambda block: ~block.outdone)["label"]
    return scan_licenses(StoredTables(spark, tables).read("documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(phrase_labels).alias("base_labels"),
        format_labels(concat(phrase_labels, template_labels)).alias("labels"),
        greatest(
            (size("phrases") > 0).cast("double"), array_max("blocks.containment")
        ).alias("score"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score, its prediction and whether its label was held out from training."""
    stored = StoredTables(spark, tables)
    documents = stored.read("documents")
    score = toxicity_model(documents, stored.read("labels")).score("text")
    scored_df = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
