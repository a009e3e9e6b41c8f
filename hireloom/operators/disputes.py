"""Resolve conflicts between records that claim the same unique key.

Files load in order. A claim on an already loaded key rejects its batch and the rest of its file, and rejected records
do not conflict with later ones. A file's outcome can therefore depend on a chain of earlier files, and simply keeping
the first record per key would reject too much. Only records with duplicate keys are considered, and they are replayed
in parallel over spans (contiguous ranges of the load order).
"""

import logging
from itertools import groupby
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from hireloom.locations import Location, join_path
from hireloom.operators.components import connected_components
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import (
    GROUP_SIZE,
    get_first_per_key,
    join_groups,
    join_skewed,
    stage_groups,
    add_group_summary,
)
from hireloom.scratch import scratch_path, stage, stage_with_count

CLAIMS_PER_TASK = 200_000

_CLAIM_COLUMNS = ("object_key", "batch_no", "record_no", "claim", "refused")
_VERDICTS_SCHEMA = "object_key string, batch_no bigint, record_no bigint, claim string, refused boolean, verdict string"
_BAD, _LOADED, _OPEN = "bad", "loaded", "open"
_CLAIM_ORDER = ("record_no", "claim")

_log = logging.getLogger(__name__)


def resolve_key_conflicts(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Find the batch at which each file stops loading.

    ``claims`` has the columns ``object_key``, ``batch_no``, ``record_no``, ``claim`` (the key as a string) and
    ``refused`` (the record is invalid regardless of other files). The result contains each file's first rejected
    claim, if any, and does not depend on ``claims_per_task``.

    Each pass range-partitions the unresolved claims into spans of about that size and replays each in its own task.
    Batches that depend on an earlier span stay unresolved. Passes continue while each resolves at least half of its
    claims. The remaining long dependency chains are replayed once sequentially, so total work is linear in the claims.
    """
    claims, claim_count = stage_with_count(claims.select(*_CLAIM_COLUMNS), "claims")
    if claim_count <= claims_per_task:
        return _filter_by_verdict(_replay_independent_spans(claims), _BAD)

    failures = [
        stage(
            get_first_per_key(claims.filter("refused"), ["object_key"], _CLAIM_ORDER),
            "stops",
        )
    ]
    pending_claims, claim_count = stage_with_count(
        _drop_redundant_claims(_filter_before_stop_batches(claims, failures[0])),
        "claims",
    )
    previous_count = inf
    while claims_per_task < claim_count <= previous_count / 2:
        _log.info("settling %d contested records", claim_count)
        verdicts = stage(
            _replay_spans(
                _with_dependency_flag(
                    _in_spans(pending_claims, ceil(claim_count / claims_per_task))
                )
            ),
            "verdicts",
        )
        unresolved = _filter_by_verdict(verdicts, _OPEN)
        conflicts = join_skewed(
            unresolved,
            _filter_by_verdict(verdicts, _LOADED).select("claim"),
            ["claim"],
            _CLAIM_COLUMNS,
        )
        failures.append(
            stage(
                get_first_per_key(
                    union_by_name([_filter_by_verdict(verdicts, _BAD), conflicts]),
                    ["object_key"],
                    _CLAIM_ORDER,
                ),
                "stops",
            )
        )
        previous_count, (pending_claims, claim_count) = claim_count, stage_with_count(
            _filter_before_stop_batches(unresolved, failures[-1]), "claims"
        )
    if claim_count > claims_per_task:
        failures.append(_resolve_file_groups(pending_claims, claims_per_task))
    else:
        failures.append(
            _filter_by_verdict(_replay_independent_spans(pending_claims), _BAD)
        )
    return _first_rejected_claims(claims, stage(union_by_name(failures), "stops"))


def _first_rejected_claims(claims: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the first ``refused`` or duplicate-key claim in each file's first rejected batch."""
    stop_batch = col("lost_from")
    position = struct("object_key", "record_no")
    processed = stage(
        _with_stop_batches(claims, failures).filter(
            stop_batch.isNull() | (col("batch_no") <= stop_batch)
        ),
        "reached",
    )
    is_stop_batch = stop_batch.eqNullSafe(col("batch_no"))
    loaded_keys = processed.filter(~is_stop_batch).select(
        "claim", position.alias("holder")
    )
    stop_batch_claims = join_skewed(
        with_occurrence_number(processed.filter(is_stop_batch), up_to=2),
        loaded_keys,
        ["claim"],
        ["object_key"],
        "left",
    )
    rejected = stop_batch_claims.filter(
        col("refused") | (col("use_no") > 1) | (col("holder") < position)
    )
    return get_first_per_key(
        rejected.select(*_CLAIM_COLUMNS), ["object_key"], _CLAIM_ORDER
    )


def _resolve_file_groups(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Replay each group of files linked by shared keys independently. Groups too large for a task run sequentially."""
    first_file = F.min("object_key").alias("node")
    linked = add_group_summary(claims, ["claim"], first_file, spread_by=_CLAIM_COLUMNS)
    linked = stage(linked.drop(GROUP_SIZE), "linked")
    components = connected_components(
        linked.select("node", "object_key").toDF("a", "b")
    )
    labelled = join_skewed(linked, components, ["node"], _CLAIM_COLUMNS, "left")
    grouped = labelled.select(
        *_CLAIM_COLUMNS, coalesce("component", "node").alias("component")
    )
    with_sizes, claim_count = stage_with_count(
        add_group_summary(grouped, ["component"], spread_by=_CLAIM_COLUMNS), "chains"
    )

    fits_in_task = col(GROUP_SIZE) <= claims_per_task
    small_group_verdicts = _replay_independent_spans(
        with_sizes.filter(fits_in_task),
        pmod(xxhash64("component"), lit(ceil(claim_count / claims_per_task))),
    )
    num_spans = ceil(with_sizes.filter(~fits_in_task).count() / claims_per_task)
    large_group_failures = (
        [
            _replay_sequentially(
                _in_spans(
                    with_sizes.filter(~fits_in_task).select(*_CLAIM_COLUMNS), num_spans
                ),
                num_spans,
            )
        ]
        if num_spans
        else []
    )
    return union_by_name(
        [_filter_by_verdict(small_group_verdicts, _BAD), *large_group_failures]
    )


def _replay_sequentially(partitioned: DataFrame, num_spans: int) -> DataFrame:
    """Replay the spans in order, reading only the current span's partition at each step.

    Each step appends its results to the next span that depends on them: loaded keys as claims that sort before all
    files, and failed files as ``refused`` claims. Each file's final failure is collected in one extra span.
    """
    spark = partitioned.sparkSession
    scratch_dir = scratch_path(partitioned.sparkSession, "sweep")
    for column in ("claim", "object_key"):
        next_span = (
            lead("span")
            .over(Window.partitionBy(column).orderBy("span"))
            .alias(f"next_span_of_{column}")
        )
        partitioned = partitioned.join(
            partitioned.select(column, "span").distinct().select("*", next_span),
            [column, "span"],
        )
    partitioned.repartition("span").write.partitionBy("span").parquet(scratch_dir)
    schema = partitioned.drop("span").schema

    def read_span(span: int) -> DataFrame:
        Location(spark, join_path(scratch_dir, f"span={span}")).make_folder()
        return spark.read.schema(schema).parquet(join_path(scratch_dir, f"span={span}"))

    def with_next_span(
        verdicts: DataFrame, claims: DataFrame, column: str
    ) -> DataFrame:
        return verdicts.join(
            claims.groupBy(column).agg(F.max(f"next_span_of_{column}").alias("span")),
            column,
        )

    for claims in map(read_span, range(num_spans)):
        verdicts = _replay_independent_spans(claims)
        loaded_keys = with_next_span(
            _filter_by_verdict(verdicts, _LOADED), claims, "claim"
        ).dropna(subset="span")
        failures = with_next_span(
            _filter_by_verdict(verdicts, _BAD), claims, "object_key"
        ).fillna({"span": num_spans})
        updates = union_by_name(
            [
                loaded_keys.withColumn("object_key", lit("")),
                failures.withColumn("refused", lit(True)),
            ]
        )
        updates.write.mode("append").partitionBy("span").parquet(scratch_dir)
    return read_span(num_spans).select(*_CLAIM_COLUMNS)


def _drop_redundant_claims(claims: DataFrame) -> DataFrame:
    """Drop claims that cannot affect any file's outcome.

    Keys claimed by exactly the same batches have the same effect, so only one representative is kept: a duplicated
    file reduces to one claim per batch. A file's third and later claims on a key are also dropped, because the second
    already stops the file.
    """
    batch_hashes = {
        half: xxhash64(lit(half), "object_key", "batch_no", "refused")
        for half in ("upper", "lower")
    }
    fingerprint = [
        F.sum(batch_hash.cast("decimal(28)")).alias(half)
        for half, batch_hash in batch_hashes.items()
    ]
    key_stats = claims.groupBy("claim").agg(
        count("*").alias(GROUP_SIZE), F.min("record_no").alias("first"), *fingerprint
    )
    representative_keys = key_stats.groupBy(GROUP_SIZE, *batch_hashes).agg(
        min_by("claim", struct("first", "claim")).alias("claim")
    )
    representative_claims = join_groups(
        claims,
        stage_groups(representative_keys, ["claim"]),
        spread_by=["object_key", "batch_no"],
    )
    return with_occurrence_number(representative_claims, up_to=2).select(
        *_CLAIM_COLUMNS
    )


def with_occurrence_number(claims: DataFrame, up_to: int) -> DataFrame:
    """Number the claims per key and file, keeping the first ``up_to``. Spark drops the rest before the shuffle."""
    occurrence_no = row_number().over(
        Window.partitionBy("claim", "object_key").orderBy("record_no")
    )
    return claims.withColumn("use_no", occurrence_no).filter(col("use_no") <= up_to)


def _filter_by_verdict(verdicts: DataFrame, verdict: str) -> DataFrame:
    return verdicts.filter(col("verdict") == verdict).drop("verdict")


def _in_spans(claims: DataFrame, num_spans: int) -> DataFrame:
    """Range-partition the claims by load order and add the partition id as ``span``. Batches are never split."""
    partitioned = claims.repartitionByRange(num_spans, "object_key", "batch_no")
    return stage(partitioned.withColumn("span", spark_partition_id()), "spans")


def _with_dependency_flag(claims: DataFrame) -> DataFrame:
    """Flag claims as ``waiting`` if their key or file also appears in an earlier span."""
    for column in ("claim", "object_key"):
        first_span = F.min("span").alias(f"first_span_of_{column}")
        claims = add_group_summary(
            claims, [column], first_span, spread_by=_CLAIM_COLUMNS
        ).drop(GROUP_SIZE)
    return claims.withColumn(
        "waiting",
        least("first_span_of_claim", "first_span_of_object_key") < col("span"),
    )


def _with_stop_batches(claims: DataFrame, failures: DataFrame) -> DataFrame:
    stop_batches = failures.groupBy("object_key").agg(
        F.min("batch_no").alias("lost_from")
    )
    return join_skewed(claims, stop_batches, ["object_key"], ["record_no"], "left")


def _filter_before_stop_batches(claims: DataFrame, failures: DataFrame) -> DataFrame:
    stop_batch = col("lost_from")
    return (
        _with_stop_batches(claims, failures)
        .filter(stop_batch.isNull() | (col("batch_no") < stop_batch))
        .drop("lost_from")
    )


def _replay_independent_spans(claims: DataFrame, span: Column | int = 0) -> DataFrame:
    """Replay spans that do not depend on each other."""
    return _replay_spans(claims.withColumns({"span": lit(span), "waiting": lit(False)}))


def _replay_spans(claims: DataFrame) -> DataFrame:
    return (
        claims.select("span", "waiting", *_CLAIM_COLUMNS)
        .groupBy("span")
        .applyInArrow(_replay_span, _VERDICTS_SCHEMA)
    )


def _replay_span(span: pa.Table) -> pa.Table:
    """Replay one span in load order. Claims rejected along with a file's first failure get no verdict and are dropped."""
    span = span.sort_by(
        [(name, "ascending") for name in ("object_key", "record_no", "claim")]
    )
    object_keys, batch_numbers, keys, is_invalid, has_dependency = (
        span[name].to_numpy().tolist()
        for name in ("object_key", "batch_no", "claim", "refused", "waiting")
    )
    verdicts = [None] * len(span)
    loaded_keys, unresolved_keys = set(), set()

    for _, file_rows in groupby(range(len(span)), object_keys.__getitem__):
        first_seen, is_unresolved = {}, False
        for _, batch_rows in groupby(file_rows, batch_numbers.__getitem__):
            rows = list(batch_rows)
            failed_rows = [
                i
                for i in rows
                if is_invalid[i]
                or keys[i] in loaded_keys
                or first_seen.setdefault(keys[i], i) != i
            ]
            if failed_rows:
                verdicts[failed_rows[0]] = _BAD
                break
            is_unresolved = is_unresolved or any(
                has_dependency[i] or keys[i] in unresolved_keys for i in rows
            )
            (unresolved_keys if is_unresolved else loaded_keys).update(
                keys[i] for i in rows
            )
            verdicts[rows[0] : rows[-1] + 1] = [
                _OPEN if is_unresolved else _LOADED
            ] * len(rows)

    result = span.select(_CLAIM_COLUMNS).append_column(
        "verdict", pa.array(verdicts, pa.string())
    )
    return result.filter(result["verdict"].is_valid())
