"""Streaming jobs that incrementally maintain clickstream tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_div
from tillhouse.operators.dedupe import with_fingerprint
from tillhouse.operators.joins import with_keys
from tillhouse.operators.sessions import assign_session_numbers, session_time_bucket
from tillhouse.quality.reconcile import METRICS, unpivot_metric_ids, with_difference
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import BIGINT, BOOLEAN, DATE, STRING, VISITOR_KEY, schema
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.table import Partitioning
from tillhouse.streaming.live import (
    LiveTable,
    deduplicate_stream,
    create_foreach_batch_table,
)
from tillhouse.web.hits import HIT_TIME_COLUMN, is_confirmation, filter_valid_hits
from tillhouse.web.visits import SESSION_TIMEOUT

_HOUR = "hour_start_gmt"
_START = "start_time_gmt"
_END = "end_time_gmt"
_DAYS_UNTIL_2100 = 47_482

RECONCILIATION = schema(
    utc_date=DATE, metric=STRING, observed=BIGINT, expected=BIGINT, difference=BIGINT
)
PAGE_TRAFFIC = schema(
    hour_start_gmt=BIGINT, pagename=STRING, unique_hits=BIGINT, unique_visitors=BIGINT
)
SESSIONS = schema(
    visid_high=BIGINT,
    visid_low=BIGINT,
    start_time_gmt=BIGINT,
    end_time_gmt=BIGINT,
    hits=BIGINT,
    purchased=BOOLEAN,
)


def _to_epoch_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to an epoch day, clamped to 1970-2100 to handle invalid timestamps."""
    return F.least(
        F.greatest(floor_div(seconds, SECONDS_PER_DAY), F.lit(0)),
        F.lit(_DAYS_UNTIL_2100),
    )


def daily_reconciliation(lake: Lake, hits: DataFrame) -> LiveTable:
    """Reconcile exact daily distinct hit and visitor counts against the lake's control totals."""
    job_name = "daily_reconciliation"
    table = lake.gold(job_name, RECONCILIATION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_merged(batch_id):
            keys = "utc_date", "metric"
            counts_df = _increment_counts(
                table.read(), batch_df, keys, {"observed": F.lit(True)}
            )
            table.rewrite(
                with_difference(counts_df, lake.control_totals().read()),
                batch_id=batch_id,
            )

    ids_df = deduplicate_stream(unpivot_metric_ids(hits, "utc_date"))
    return create_foreach_batch_table(lake, job_name, ids_df, table, process_batch)


def hourly_page_traffic(lake: Lake, hits: DataFrame) -> LiveTable:
    """Count exact distinct hits and visitors per page and event-time hour, including late hits."""
    job_name = "hourly_page_traffic"
    keys = (_HOUR, "pagename")
    by_day = Partitioning("epoch_day", lambda: _to_epoch_day(_HOUR))
    table = lake.gold(job_name, PAGE_TRAFFIC, partitioning=by_day, sort_by=keys)
    count_conditions = {
        f"unique_{metric}": F.col("metric") == metric for metric in METRICS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_merged(batch_id):
            existing_df = table.read(table.partitions_of(batch_df))
            table.rewrite(
                _increment_counts(existing_df, batch_df, keys, count_conditions),
                batch_id=batch_id,
            )

    hourly_df = hits.withColumn(
        _HOUR,
        F.try_multiply(
            floor_div(HIT_TIME_COLUMN, SECONDS_PER_HOUR), F.lit(SECONDS_PER_HOUR)
        ),
    )
    ids_df = deduplicate_stream(
        unpivot_metric_ids(hourly_df.filter(F.col(_HOUR).isNotNull()), *keys)
    )
    return create_foreach_batch_table(lake, job_name, ids_df, table, process_batch)


def _increment_counts(
    existing_df: DataFrame,
    new_ids_df: DataFrame,
    keys: Sequence[str],
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Increment each existing count by the number of new non-null IDs that match its condition."""
    has_id = F.col("id").isNotNull()
    increments = (
        (has_id & condition).cast("long") for condition in count_conditions.values()
    )
    combined_df = existing_df.select(*keys, *count_conditions).union(
        new_ids_df.select(*keys, *increments)
    )
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_conditions)
    )


def visitor_sessions(
    lake: Lake, hits: DataFrame, timeout: int = SESSION_TIMEOUT
) -> LiveTable:
    """Sessionize hits per visitor, extending and merging sessions as late hits arrive.

    Only a micro-batch's new hits are merged with the stored sessions; earlier hits are never
    re-sorted. Sessions are partitioned by start and end day, so a batch reads only the partitions
    that overlap the days its hits cover once padded by the timeout.
    """
    job_name = "visitor_sessions"
    flagged_df = filter_valid_hits(hits, VISITOR_KEY).withColumn(
        "purchased", F.coalesce(is_confirmation(), F.lit(False))
    )
    deduplicated_df = deduplicate_stream(
        with_fingerprint(flagged_df, *VISITOR_KEY, HIT_TIME_COLUMN, "purchased")
    )
    by_day_range = Partitioning(
        "days", lambda: F.concat_ws("_to_", *map(_to_epoch_day, (_START, _END)))
    )
    table = lake.silver(
        "sessions", SESSIONS, partitioning=by_day_range, sort_by=VISITOR_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            return
        with short_lived(lake.spark) as persist:
            # A plan that references the batch twice misses its cache and reruns the stateful step.
            new_spans_df = persist(_aggregate_hit_spans(batch_df, timeout))
            existing_df = table.read(
                _prune_partitions(table.partitions(), new_spans_df, timeout)
            )
            merged_df = persist(
                _merge_changed_sessions(existing_df, new_spans_df, timeout)
            )
            superseded_df = merged_df.select(*VISITOR_KEY, F.inline("replaces"))
            table.merge(
                merged_df.drop("replaces"),
                [*VISITOR_KEY, _START],
                superseded_df,
                batch_id,
            )

    return create_foreach_batch_table(
        lake, job_name, deduplicated_df, table, process_batch
    )


def _aggregate_hit_spans(hits: DataFrame, timeout: int) -> DataFrame:
    """Aggregate hits into one span per visitor and time bucket; each lies within one session."""
    spans_df = hits.groupBy(
        *VISITOR_KEY, session_time_bucket(HIT_TIME_COLUMN, timeout)
    ).agg(
        F.min(HIT_TIME_COLUMN).alias(_START),
        F.max(HIT_TIME_COLUMN).alias(_END),
        F.count("*").alias("hits"),
        F.some("purchased").alias("purchased"),
    )
    return spans_df.drop("slot")


def _prune_partitions(
    partitions: Sequence[str], spans_df: DataFrame, timeout: int
) -> list[str]:
    offsets = (_START, -timeout), (_END, timeout)
    day_bounds = (
        _to_epoch_day(F.coalesce(F.try_add(column, F.lit(offset)), column))
        for column, offset in offsets
    )
    day_ranges = spans_df.select(F.array(*day_bounds)).distinct().collect()

    def overlaps_batch(partition: str) -> bool:
        first_day, last_day = map(int, partition.split("_to_"))
        return any(
            first_day <= range_end and range_start <= last_day
            for ((range_start, range_end),) in day_ranges
        )

    return list(filter(overlaps_batch, partitions))


def _merge_changed_sessions(
    existing_df: DataFrame, new_spans_df: DataFrame, timeout: int
) -> DataFrame:
    """Return the sessions that contain a new span, each with the stored ones it ``replaces``."""
    spans_df = with_keys(existing_df, new_spans_df, VISITOR_KEY).withColumn(
        "is_stored", F.lit(True)
    )
    spans_df = spans_df.unionByName(new_spans_df.withColumn("is_stored", F.lit(False)))
    return (
        assign_session_numbers(spans_df, VISITOR_KEY, _START, _END, timeout)
        .groupBy(*VISITOR_KEY, "session_number")
        .agg(
            F.min(_START).alias(_START),
            F.max(_END).alias(_END),
            F.sum("hits").alias("hits"),
            F.some("purchased").alias("purchased"),
            F.collect_list(F.when(F.col("is_stored"), F.struct(_START, _END))).alias(
                "replaces"
            ),
            F.every("is_stored").alias("untouched"),
        )
        .filter(~F.col("untouched"))
        .drop("session_number", "untouched")
    )
