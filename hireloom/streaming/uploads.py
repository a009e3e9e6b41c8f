"""Load hire files as they are uploaded. The result depends on upload times, never on arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hireloom.operators.batch_rule import validate_files_independently
from hireloom.operators.keys import (
    find_duplicate_candidates,
    flag_duplicate_candidates,
    prune_by_id_buckets,
    split_records_to_validate,
)
from hireloom.operators.records import is_well_typed, route_objects, stage_records
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import (
    get_first_per_key,
    get_last_per_key,
    filter_by_matching_keys,
)
from hireloom.schema import HIRES, OBJECTS_TABLE, TEXT, TIMESTAMP, build_schema
from hireloom.scratch import cached_on_disk, stage, stage_with_count
from hireloom.sinks.warehouse import (
    Append,
    Change,
    Upsert,
    Warehouse,
    open_target_warehouse,
)
from hireloom.sources.delivery import (
    data_files_only,
    is_packed,
    list_objects,
    read_listed_files,
)
from hireloom.sources.large_files import balance_files
from hireloom.streaming.runner import run_stream
from hireloom.streaming.sources import (
    read_upload_events,
    read_stream,
    create_trigger_stream,
)

IMPORTED_HIRES = "imported_hires"
FAILED_FILES = "failed_files"
SEEN_FILES = "seen_files"

_UPLOAD_ORDER = ("last_modified", "object_key")
_IMPORTED_SCHEMA = StructType(
    [*HIRES.schema, *build_schema(object_key=TEXT, last_modified=TIMESTAMP)]
)


def stream_import_hire_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Load hire files into ``imported_hires`` as they land in a delivery.

    Each file is validated independently against the batch rule. If an id appears in several files, the earliest upload
    wins and no other records are rejected. Files that fail fully or partially are recorded in ``failed_files``.

    A packed delivery is read as a stream of rows. A plain folder is listed on every trigger and compared with the
    ``seen_files`` table, because Spark's file source ignores names that start with ``_`` or ``.``. To avoid listing
    a large folder, set ``arrivals`` to a folder that receives upload events as Parquet files, with the columns
    ``object_key``, ``last_modified`` and ``size_bytes``.
    """

    def load_packed_files(objects: DataFrame, snapshot: Warehouse) -> dict[str, Change]:
        files = data_files_only(route_objects(objects, [HIRES]))
        return _load_files(
            balance_files(files, objects.rdd.getNumPartitions(), [HIRES]), snapshot
        )

    def load_files_from_events(
        events: DataFrame, snapshot: Warehouse
    ) -> dict[str, Change]:
        listing = data_files_only(
            route_objects(
                get_last_per_key(events, ["object_key"], ["last_modified"]), [HIRES]
            )
        )
        return _load_files(read_listed_files(listing, source, [HIRES]), snapshot)

    def load_new_files(_: DataFrame, snapshot: Warehouse) -> dict[str, Change]:
        listing = data_files_only(list_objects(snapshot.spark, source, [HIRES]))
        seen_files = snapshot.read_or_empty(SEEN_FILES, build_schema(object_key=TEXT))
        new_files, count = stage_with_count(
            listing.join(seen_files, "object_key", "left_anti"), "unseen"
        )
        if count == 0:
            return {}
        return {
            **_load_files(read_listed_files(new_files, source, [HIRES]), snapshot),
            SEEN_FILES: Append(new_files.select("object_key")),
        }

    warehouse = open_target_warehouse(spark, target)
    if arrivals:
        final_snapshot = run_stream(
            read_upload_events(spark, arrivals),
            warehouse,
            IMPORTED_HIRES,
            load_files_from_events,
            interval,
        )
    elif is_packed(spark, source, [HIRES]):
        final_snapshot = run_stream(
            read_stream(spark, source, OBJECTS_TABLE),
            warehouse,
            IMPORTED_HIRES,
            load_packed_files,
            interval,
        )
    else:
        final_snapshot = run_stream(
            create_trigger_stream(spark),
            warehouse,
            IMPORTED_HIRES,
            load_new_files,
            interval,
        )
    return final_snapshot.read_or_empty(IMPORTED_HIRES, _IMPORTED_SCHEMA).drop(
        "last_modified"
    )


def _load_files(files: DataFrame, snapshot: Warehouse) -> dict[str, Change]:
    records = stage_records(files, [HIRES])
    imported = snapshot.read_or_empty(IMPORTED_HIRES, _IMPORTED_SCHEMA)
    if has_imported := IMPORTED_HIRES in snapshot.names:
        imported = prune_by_id_buckets(imported, records)
    # An id duplicated within a file is also a global duplicate, so one candidate set covers both checks.
    candidates = find_duplicate_candidates(
        records.filter(is_well_typed()), within=[], taken=imported
    )
    if candidates.are_few:
        records_to_validate, clean_records = split_records_to_validate(
            flag_duplicate_candidates(records, within=[], suspects=candidates)
        )
        with cached_on_disk(records_to_validate):
            validation = validate_files_independently(records_to_validate, [HIRES])
            valid_records = validation.kept_records()
            already_imported = (
                valid_records.filter("is_taken") if has_imported else None
            )
            deduplicated = stage(
                _get_earliest_uploads(valid_records, imported, already_imported),
                "settled",
            )
        hires = union_by_name(
            [
                deduplicated,
                replace(validation, records=clean_records)
                .kept_records()
                .select(*imported.columns),
            ]
        )
    else:
        validation = validate_files_independently(records, [HIRES])
        hires = _get_earliest_uploads(
            validation.kept_records(), imported, taken=imported
        )
    return {
        IMPORTED_HIRES: Upsert(hires, ["id"]),
        FAILED_FILES: Append(validation.report().filter(col("error").isNotNull())),
    }


def _get_earliest_uploads(
    incoming: DataFrame, imported: DataFrame, taken: DataFrame | None
) -> DataFrame:
    """Return the earliest uploaded row for each incoming id. Only duplicate candidates are shuffled.

    ``taken`` must contain at least the incoming ids that have already been imported.
    """
    flagged = flag_duplicate_candidates(incoming, within=[], taken=taken)
    candidates = flagged.filter("is_suspect").select(*imported.columns)
    earliest = get_first_per_key(
        union_by_name(
            [candidates, filter_by_matching_keys(imported, candidates, "id")]
        ),
        ["id"],
        _UPLOAD_ORDER,
    )
    return union_by_name(
        [flagged.filter(~col("is_suspect")).select(*imported.columns), earliest]
    )
