"""Peer groups of departments, for fairer comparisons than one company-wide mean."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from hireloom.operators.kmeans import k_means
from hireloom.operators.ordering import with_position
from hireloom.plans.breakdowns import count_hires_by_department_and_job
from hireloom.scratch import checkpoint
from hireloom.sources.tables import StoredTables


def cluster_departments_by_job_mix(
    spark: SparkSession, tables: str, clusters: int = 8
) -> DataFrame:
    """Cluster departments that hire for similar jobs, using k-means on each job's share of their hires.

    Centroids are seeded from large departments, whose shares are the least noisy. ``cluster_id`` is the smallest
    department id in the cluster, and ``centre_distance`` is the Euclidean distance from a department to its centroid.
    """
    stored = StoredTables(spark, tables)
    feature_indices = with_position(
        stored.jobs.select(col("id").alias("job_id")), ["job_id"], "slot"
    )
    job_share = col("hires") / F.sum("hires").over(Window.partitionBy("department_id"))
    feature_vectors = (
        count_hires_by_department_and_job(stored)
        .join(feature_indices, "job_id")
        .withColumn("value", job_share)
        .groupBy("department_id")
        .agg(
            F.sum("hires").alias("hires"),
            sort_array(collect_list(struct("slot", "value"))).alias("entries"),
        )
    )
    return k_means(
        checkpoint(feature_vectors),
        feature_indices.count() + 1,
        clusters,
        weight="hires",
    ).select(
        "department_id",
        "hires",
        F.min("department_id").over(Window.partitionBy("cluster")).alias("cluster_id"),
        col("distance").alias("centre_distance"),
    )
