"""Approximate queries that use sketches and sampling to avoid full-table shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    timestamp_diff,
    when,
    xxhash64,
)

from hireloom.operators.hires import (
    QUARTERS,
    count_hires,
    filter_dated_hires,
    filter_by_hire_year,
    filter_known_references,
)
from hireloom.operators.membership import BloomFilter
from hireloom.schema import REPORT_YEAR
from hireloom.scratch import checkpoint
from hireloom.sinks.warehouse import Replace, Warehouse, open_target_warehouse
from hireloom.sources.tables import StoredTables

ID_FILTER = "hire_id_filter"

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Per-partition sketches are merged in this many groups so that no single task has to merge them all.
_SKETCH_GROUPS = 256
_ID_FILTER_WORDS = "hire_id_filter_words"


def approx_distinct_names(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct name count per department and year. Rows with a null year cover all years.

    The all-years count is the union of the yearly HyperLogLog sketches, so names are read once and never shuffled.
    """
    stored = StoredTables(spark, tables)
    # The sketch ignores nulls, but xxhash64 maps null to a non-null hash that would be counted.
    name_hash = when(col("name").isNotNull(), xxhash64("name"))
    yearly_sketches = (
        filter_dated_hires(stored.hires)
        .select("department_id", "hire_year", name_hash.alias("name"))
        .groupBy("department_id", "hire_year")
        .agg(
            count("*").alias("hires"),
            hll_sketch_agg("name", _HLL_LOG_SIZE).alias("names"),
        )
    )
    return (
        filter_known_references(yearly_sketches, department_id=stored.departments)
        .groupingSets(
            [["department_id", "hire_year"], ["department_id"]],
            "department_id",
            "hire_year",
        )
        .agg(
            F.sum("hires").alias("hires"),
            hll_sketch_estimate(hll_union_agg("names")).alias("distinct_names"),
        )
    )


def approx_frequent_names(
    spark: SparkSession, tables: str, one_in: int = 1000
) -> DataFrame:
    """Find frequent names (heavy hitters), which are likely to be placeholders.

    Returns every name with a frequency of at least ``1 / one_in`` among non-null names, and none with half that or less.
    Each group of input partitions builds one frequent-items sketch and emits its top-k names. At these sketch sizes, the
    error of the summed estimates is below a quarter of the frequency threshold for any data distribution.
    """
    named_hires = StoredTables(spark, tables).hires.filter(col("name").isNotNull())
    top_names = call_function(
        "approx_top_k", col("name"), lit(8 * one_in), lit(24 * one_in)
    )
    sketches = checkpoint(
        named_hires.select(
            "name", (spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")
        )
        .groupBy("sketch_group")
        .agg(count("*").alias("hires"), top_names.alias("leaders"))
    )
    candidates = sketches.select(inline("leaders").alias("name", "estimate"))
    estimates = candidates.groupBy("name").agg(
        F.sum("estimate").alias("estimated_hires")
    )
    return estimates.filter(
        col("estimated_hires")
        >= sketches.agg(F.sum("hires")).scalar() * (0.75 / one_in)
    )


def approx_reporting_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of the hire-to-receipt delay in hours per sender, to tell when a quarter's data is complete."""
    messages = filter_dated_hires(StoredTables(spark, tables).feed)
    delay_hours = timestamp_diff("MICROSECOND", "hire_time", "received_at") / 3.6e9
    delays = messages.select(
        "message_id", "sender", delay_hours.alias("hours")
    ).distinct()
    quantiles = percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return delays.groupBy("sender").agg(
        count("*").alias("message_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50_hours", "p90_hours", "p99_hours"])
        ),
    )


def store_id_filter(warehouse: Warehouse, hires: DataFrame) -> None:
    """Write a Bloom filter of the hire ids to the ``hire_id_filter`` table, using about three bytes per id."""
    bloom_filter = BloomFilter.build(hires, "id")
    warehouse.commit(
        {ID_FILTER: Replace(bloom_filter.words)},
        {_ID_FILTER_WORDS: bloom_filter.word_count},
    )


def screen_incoming_ids(
    spark: SparkSession, tables: str, target: str | None = None, reuse: bool = False
) -> DataFrame:
    """Check the feed's ids for primary key conflicts using a Bloom filter of the stored ids.

    ``maybe_stored`` is true for every stored id, with a false positive rate of about 0.4%. The filter is written to
    ``target``. With ``reuse``, an existing filter is used instead and the hires table is not read.
    """
    stored = StoredTables(spark, tables)
    warehouse = open_target_warehouse(spark, target)
    if not (reuse and ID_FILTER in warehouse.names):
        store_id_filter(warehouse, stored.hires)
    bloom_filter = BloomFilter(
        warehouse.read(ID_FILTER), warehouse.progress[_ID_FILTER_WORDS]
    )
    return bloom_filter.screen(
        stored.feed.select("id").dropna().distinct(), "id", "maybe_stored"
    )


def estimate_quarterly_hires(
    spark: SparkSession,
    tables: str,
    year: int = REPORT_YEAR,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each department's quarterly hires from a random sample of the table.

    Rows are sampled by a hash of the id and the seed, so the sample does not depend on row order or task retries.
    """
    if not 0 < rate <= 1:
        raise ValueError("rate must lie above 0 and be at most 1")
    stored = StoredTables(spark, tables)
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / float(1 << 53)
    group_keys = ["department_id", "hire_quarter"]
    sample_counts = count_hires(
        filter_by_hire_year(stored.hires.filter(uniform_hash < rate), year),
        *group_keys,
        name="sampled_hires",
    )
    department_quarters = stored.departments.select(
        "id", explode(lit(list(QUARTERS)))
    ).toDF(*group_keys)
    counts = department_quarters.join(sample_counts, group_keys, "left").fillna(
        {"sampled_hires": 0}
    )
    return counts.withColumn(
        "estimated_hires", F.round(col("sampled_hires") / rate).cast("bigint")
    )
