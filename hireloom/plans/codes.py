"""Co-occurrence models of department, job and hire date, used to impute missing codes and detect incorrect ones.

Both models are count-based and deterministic. Training is a single aggregation, and scoring runs on distinct
combinations (contingency table cells) rather than individual hires.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from hireloom.functions.dates import quarter_index
from hireloom.operators.hires import (
    count_hires,
    flag_known_references,
    filter_known_references,
    add_hire_time,
)
from hireloom.operators.ordering import with_position
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import (
    GROUP_SIZE,
    join_groups,
    join_null_safe,
    stage_groups,
)
from hireloom.scratch import checkpoint, stage, stage_with_metric
from hireloom.session import get_shuffle_partitions
from hireloom.sources.tables import StoredTables

# Smoothing prior: at this many hires, a department's quarterly distribution has the same weight as the company's.
CALENDAR_PRIOR_HIRES = 200
# Seasonality and noise can easily make a quarter four times rarer than expected, so only flag dates beyond that.
DATE_ALLOWANCE_BITS = 2

_CELL_KEYS = ["department_id", "job_id", "quarter"]


def _add_quarter(hires: DataFrame) -> DataFrame:
    return (
        add_hire_time(hires)
        .withColumn("quarter", quarter_index(col("hire_time")))
        .select("id", *_CELL_KEYS)
    )


def _marginal_counts(cells: DataFrame, *keys: str, name: str) -> DataFrame:
    return cells.groupBy(*keys).agg(F.sum(GROUP_SIZE).alias(name))


def predict_departments(train_counts: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``predicted_department_id`` and ``confidence`` to ``features`` using naive Bayes on job and calendar quarter.

    ``train_counts`` holds hire counts per department, job and quarter; ``features`` has one row per ``job_id`` and
    ``quarter``. Candidates are the departments that hired for the job, or all departments if it is null or unseen.
    """
    job_counts = _marginal_counts(
        train_counts.filter(col("job_id").isNotNull()),
        "job_id",
        "department_id",
        name="votes",
    )
    candidates = union_by_name(
        [job_counts, _marginal_counts(train_counts, "department_id", name="votes")]
    ).withColumnRenamed("job_id", "seen_job")

    feature_columns = ["seen_job", "quarter"]
    seen_jobs = train_counts.select(col("job_id").alias("seen_job")).distinct()
    inputs = checkpoint(
        features.join(seen_jobs, col("job_id") == col("seen_job"), "left")
    )
    # The candidate join fans out a small input, so set the partition count explicitly instead of relying on input size.
    distinct_features = (
        inputs.select(*feature_columns)
        .repartition(get_shuffle_partitions(features.sparkSession), *feature_columns)
        .distinct()
    )
    candidate_counts = (
        join_null_safe(distinct_features, candidates, ["seen_job"])
        .join(
            _marginal_counts(train_counts, "department_id", name="in_department"),
            "department_id",
        )
        .join(
            _marginal_counts(train_counts, "quarter", name="in_quarter"),
            "quarter",
            "left",
        )
        .join(
            _marginal_counts(train_counts, "department_id", "quarter", name="in_both"),
            ["department_id", "quarter"],
            "left",
        )
    )
    quarter_share = col("in_quarter") / train_counts.agg(F.sum(GROUP_SIZE)).scalar()
    scaled_count = coalesce("in_both", lit(0)) / quarter_share
    lift = (scaled_count + CALENDAR_PRIOR_HIRES) / (
        col("in_department") + CALENDAR_PRIOR_HIRES
    )
    # Decimal sums are order-independent. The +1 below is a pseudocount for a department never seen with the job.
    scored = candidate_counts.withColumn(
        "score", (col("votes") * coalesce(lift, lit(1))).cast("decimal(28,6)")
    )
    predictions = scored.groupBy(*feature_columns).agg(
        min_by("department_id", struct(-col("score"), "department_id")).alias(
            "predicted_department_id"
        ),
        (F.max("score").cast("double") / (F.sum("score").cast("double") + 1)).alias(
            "confidence"
        ),
    )
    return (
        join_null_safe(inputs, predictions, feature_columns, "left")
        .drop("seen_job")
        .fillna({"confidence": 0.0})
    )


def predict_missing_departments(
    spark: SparkSession, tables: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a department for each hire without a known one (``fill``), so it can be included in reports.

    Hires with a known department and an id divisible by ``hold_out_every`` form a holdout set (``test``). They are
    excluded from training but still scored, so prediction quality can be evaluated on every run.
    """
    stored = StoredTables(spark, tables)
    hires = flag_known_references(
        _add_quarter(stored.hires), department_id=stored.departments
    )
    is_known = col("department_id_known")
    is_train = is_known & (col("id") % hold_out_every != 0)
    row_kind = when(is_known, "test").otherwise("fill").alias("row_kind")

    counts = stage(
        count_hires(hires, is_train.alias("trains"), *_CELL_KEYS, name=GROUP_SIZE),
        "cells",
    )
    feature_columns = ["job_id", "quarter"]
    features = _marginal_counts(
        counts.filter(~col("trains")), *feature_columns, name=GROUP_SIZE
    )
    predictions = stage_groups(
        predict_departments(counts.filter("trains"), features), feature_columns
    )
    scored_hires = join_groups(hires.filter(~is_train), predictions, spread_by=["id"])
    return scored_hires.select(
        "id", row_kind, "department_id", "predicted_department_id", "confidence"
    )


def _add_surprise_score(
    df: DataFrame, cells: DataFrame, hires: int, column_pair: list[str], name: str
) -> DataFrame:
    """Add the smoothed negative pointwise mutual information of ``column_pair``, in bits.

    Counts are leave-one-out, so each hire is scored against the *other* hires.
    """
    marginal_a, marginal_b = (
        F.sum("together").over(Window.partitionBy(column)) - 1 for column in column_pair
    )
    surprise_bits = log2((marginal_a / hires * marginal_b + 1) / col("together"))
    return join_null_safe(
        df,
        _marginal_counts(cells, *column_pair, name="together").select(
            *column_pair, surprise_bits.alias(name)
        ),
        column_pair,
    )


def _add_most_frequent_codes(cells: DataFrame) -> DataFrame:
    """Add the most frequent department for each row's job and the most frequent job for its department."""
    pair_counts = _marginal_counts(cells, "department_id", "job_id", name="hires")
    for group_key, column in (("job_id", "department_id"), ("department_id", "job_id")):
        most_frequent = min_by(column, struct(-col("hires"), column)).alias(
            f"usual_{column}"
        )
        cells = cells.join(pair_counts.groupBy(group_key).agg(most_frequent), group_key)
    return cells


def _score_cells(counts: DataFrame) -> DataFrame:
    """Add the ``surprise`` score and ``least_usual`` pair to each combination of department, job and quarter."""
    cells, total_hires = stage_with_metric(
        _add_most_frequent_codes(stage(counts, "counts")), "cells", F.sum(GROUP_SIZE)
    )
    column_pairs = {
        "own_codes": ["department_id", "job_id"],
        "usual_codes": ["usual_department_id", "usual_job_id"],
        "department_and_date": ["department_id", "quarter"],
        "job_and_date": ["job_id", "quarter"],
    }
    scored = cells
    for name, column_pair in column_pairs.items():
        scored = _add_surprise_score(scored, cells, total_hires or 1, column_pair, name)

    pair_scores = {
        name: col(name) - DATE_ALLOWANCE_BITS
        for name in ("department_and_date", "job_and_date")
    }
    pair_scores["department_and_job"] = col("own_codes") + col("usual_codes")
    top_pair = greatest(
        *(
            struct(bits.alias("bits"), lit(name).alias("pair"))
            for name, bits in pair_scores.items()
        )
    )
    surprise = sum(greatest(bits, lit(0.0)) for bits in pair_scores.values())
    return scored.withColumns(
        {"surprise": surprise, "least_usual": top_pair.getField("pair")}
    )


def flag_miscoded_hires(
    spark: SparkSession, tables: str, top: int | None = None
) -> DataFrame:
    """Rank potentially miscoded hires by how anomalous their combination of department, job and date is.

    Each pair of attributes is compared with its expected frequency under independence. ``surprise`` sums the
    shortfalls in bits, so a job is not flagged just for being rare. Counts for a single department and job are sparse,
    so they are also scored after pooling departments by most frequent job and jobs by most frequent department.
    ``least_usual`` names the most anomalous pair, and the two ``usual_*`` codes are the most likely corrections.
    If ``top`` is set, only that many of the highest-ranked hires are returned.

    Null and unknown codes need no model and are reported by ``orphan_references`` and ``report_reconciliation``.
    """
    stored = StoredTables(spark, tables)
    hires = _add_quarter(stored.hires)
    counts = filter_known_references(
        count_hires(hires, *_CELL_KEYS, name=GROUP_SIZE),
        department_id=stored.departments,
        job_id=stored.jobs,
    )

    anomalous_cells = stage_groups(
        _score_cells(counts).filter(col("surprise") > 0), _CELL_KEYS
    )
    anomalous_hires = join_groups(hires, anomalous_cells, spread_by=["id"])
    output_columns = [
        "id",
        "department_id",
        "job_id",
        "surprise",
        "least_usual",
        "usual_department_id",
        "usual_job_id",
    ]
    ranked = with_position(
        anomalous_hires, [desc("surprise"), *_CELL_KEYS, "id"], "suspect_rank"
    ).select("suspect_rank", *output_columns)
    return ranked if top is None else ranked.filter(col("suspect_rank") <= top)
