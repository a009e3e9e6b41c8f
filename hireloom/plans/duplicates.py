"""Deduplicate hires, departments and jobs re-entered under different ids, which key constraints cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hireloom.functions.text import folded
from hireloom.operators.components import connected_components
from hireloom.operators.hires import filter_dated_hires
from hireloom.operators.near_names import find_candidates, link_candidates
from hireloom.operators.shaping import union_by_name, add_columns_without_pushdown
from hireloom.operators.skew import (
    GROUP_SIZE,
    join_groups,
    stage_groups,
    add_group_summary,
)
from hireloom.operators.sparse_join import SparseSide
from hireloom.plans.quality import find_lookup_label_variants
from hireloom.schema import HIRES, LOOKUP_BY_FOREIGN_KEY
from hireloom.scratch import stage
from hireloom.sinks.warehouse import open_target_warehouse
from hireloom.sources.tables import StoredTables

DEDUPLICATED_HIRES = "hires_without_doubles"

_DEPARTMENT_JOB_KEYS = ["department_id", "job_id"]
_DEDUP_KEYS = [*_DEPARTMENT_JOB_KEYS, "name", "day"]


def _normalize_for_matching(hires: DataFrame) -> DataFrame:
    """Normalize names and drop hires that lack a name or a hire date."""
    normalized = add_columns_without_pushdown(
        filter_dated_hires(hires), {"name": folded(col("name"))}
    )
    return (
        normalized.filter(col("name") != "")
        .withColumnRenamed("hire_day", "day")
        .select("id", *_DEDUP_KEYS)
    )


def find_duplicate_hires(hires: DataFrame) -> DataFrame:
    """Find hires that match one with a lower id on normalized name, hire date, department and job (null-safe)."""
    kept_id = F.min("id").alias("kept_id")
    duplicates = add_group_summary(
        _normalize_for_matching(hires),
        _DEDUP_KEYS,
        kept_id,
        spread_by=["id"],
        min_size=2,
    )
    return duplicates.filter(col("id") != col("kept_id")).select(
        "id", "kept_id", GROUP_SIZE
    )


def deduplicate_hires(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Write the deduplicated hires to ``hires_without_doubles`` and return the removed duplicates."""
    hires = StoredTables(spark, tables).hires
    duplicates = stage(find_duplicate_hires(hires), "doubles")
    open_target_warehouse(spark, target).replace(
        {DEDUPLICATED_HIRES: hires.join(duplicates, "id", "left_anti")}
    )
    return duplicates


def find_near_duplicates(hires: DataFrame, max_days: int = 7) -> DataFrame:
    """Return the connected components of fuzzy-matched hires as ``(id, group_id, group_size)``.

    Two hires match if they have the same non-null department and job, are at most ``max_days`` apart, and their
    normalized names are within edit distance 1. Exact matches collapse into one node before names are compared, so
    even a very frequent placeholder name contributes only a few rows.
    """
    normalized = stage(
        _normalize_for_matching(hires.dropna(subset=_DEPARTMENT_JOB_KEYS)), "entries"
    )
    candidates = find_candidates(normalized, _DEPARTMENT_JOB_KEYS, max_days)
    components = connected_components(
        link_candidates(candidates, _DEPARTMENT_JOB_KEYS, max_days)
    )
    members = (
        candidates.select(*_DEDUP_KEYS, "node", col(GROUP_SIZE).alias("hires"))
        .distinct()
        .join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("hires") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    aggregations = [F.min("node").alias("group_id"), F.sum("hires").alias("members")]
    grouped = add_group_summary(
        members, ["component"], *aggregations, spread_by=["node"]
    )
    groups_by_key = stage_groups(
        grouped.select(
            *_DEDUP_KEYS, col("hires").alias(GROUP_SIZE), "group_id", "members"
        ),
        _DEDUP_KEYS,
    )
    prefiltered = SparseSide(
        groups_by_key.summaries, groups_by_key.summaries.count()
    ).sift(normalized, _DEDUP_KEYS)
    return join_groups(prefiltered, groups_by_key, spread_by=["id"]).select(
        "id", "group_id", col("members").alias(GROUP_SIZE)
    )


def find_near_duplicate_hire_groups(
    spark: SparkSession, tables: str, max_days: int = 7
) -> DataFrame:
    """Group hires that likely refer to the same person, allowing for typos and small date differences."""
    return find_near_duplicates(StoredTables(spark, tables).hires, max_days)


def merge_label_variants(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Merge departments and jobs whose labels differ only in case or spacing, and return the remapped hires.

    In each group from ``find_lookup_label_variants``, the row with the most hires is canonical and the other rows'
    hires are remapped to it. All three tables are written to ``target``, where variants no longer split report rows.
    """
    stored = StoredTables(spark, tables)
    variants = stage(
        find_lookup_label_variants(spark, tables).filter(col("id") != col("main_id")),
        "variants",
    )
    hires = stored.hires
    lookups = {}
    remapped_hires = []
    for foreign_key, spec in LOOKUP_BY_FOREIGN_KEY.items():
        id_mapping = variants.filter(col("table_name") == spec.name).select(
            "id", "main_id"
        )
        lookups[spec.name] = stored.read(spec.name).join(id_mapping, "id", "left_anti")
        id_mapping = id_mapping.withColumnRenamed("id", foreign_key)
        hires = (
            hires.join(id_mapping, foreign_key, "left")
            .withColumn(foreign_key, coalesce("main_id", foreign_key))
            .drop("main_id")
        )
        remapped_hires.append(
            stored.hires.join(id_mapping, foreign_key).select(
                "id", lit(foreign_key), foreign_key, "main_id"
            )
        )

    open_target_warehouse(spark, target).replace(
        {**lookups, HIRES.name: hires.select(*HIRES.columns)}
    )
    return union_by_name(
        df.toDF("id", "column_name", "old_id", "new_id") for df in remapped_hires
    )
