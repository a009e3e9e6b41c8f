"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "rank",
        "variant",
        "found",
        "rank_0",
        "found_0",
        "key",
        "start",
        "length",
        "ids",
        "bytes",
        "cut",
        "group_size",
    ),
    *(
        "fingerprint",
        "leader",
        "component_id",
        "score",
        "toxic",
        "node",
        "layout",
        "blocks",
        "leaf",
        "row_0",
        "a.b",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def words(rng: random.Random, count: int) -> list[str]:
    syllables = ["ba", "ré", "ko", "mi", "tu", "ße", "no", "li", "ga", "字", "fe", "do"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def make_overlapping_documents(
    seed: int, count: int, separators: tuple[str, ...] = (" ",)
) -> list[tuple[int, str | None]]:
    """Generate documents that mix random text with slices of a few shared passages. The ids are unordered."""
    rng = random.Random(seed)
    shared_passages = [words(rng, 40) for _ in range(4)]
    texts = [None, "", " \t\n", "alone", "la " * 300, "a" * 700]
    for _ in range(count):
        doc_words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(30)
            random_words = words(rng, rng.randint(1, 12))
            doc_words += rng.choice(
                [
                    random_words,
                    rng.choice(shared_passages)[start : start + rng.randint(1, 30)],
                ]
            )
        texts.append("".join(word + rng.choice(separators) for word in doc_words))
    texts += rng.sample(texts, 5)
    return list(
        zip(
            [-(2**63), 2**63 - 2, *rng.sample(range(-500, 500), len(texts) - 2)],
            texts,
            strict=True,
        )
    )
