"""Repair of GPS spikes: single outlier fixes that appear as an impossibly fast jump away and back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import is_too_fast
from farelane.functions.geometry import (
    equirectangular_km,
    point_from_prefix,
    is_same_point,
)
from farelane.functions.times import HOUR, seconds_between
from farelane.operators.ordered import track_order, with_previous
from farelane.operators.runs import RunSpec, first, last, explode_run_members
from farelane.operators.segments import with_segment_metrics
from farelane.operators.skew import broadcast_if_small
from farelane.rules import DEFAULT_RULES, Rules
from farelane.storage.scratch import materialize

_FIRST_SEGMENT_COLUMNS = (
    "segment_id",
    "start_ts",
    "start_lat",
    "start_lon",
    "start_status",
)
_SECOND_SEGMENT_COLUMNS = ("end_ts", "end_lat", "end_lon", "end_status", "is_full")


def repair_spikes(segments_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all segments with metrics, merging the two segments of each spike into one ``repaired`` segment."""
    merged_df = materialize(
        _drop_overlapping_spikes(materialize(_detect_spikes(segments_df, rules)))
    )
    replaced_ids_df = merged_df.select(
        F.explode(F.array("segment_id", "second_id")).alias("segment_id")
    )
    unchanged_df = segments_df.join(
        broadcast_if_small(replaced_ids_df), "segment_id", "left_anti"
    )
    columns = ["taxi_id", *_FIRST_SEGMENT_COLUMNS, *_SECOND_SEGMENT_COLUMNS]
    combined_df = unchanged_df.select(
        *columns, F.lit(False).alias("repaired")
    ).unionByName(merged_df.select(*columns, F.lit(True).alias("repaired")))
    return with_segment_metrics(combined_df, rules)


def _detect_spikes(segments_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the second segment of each spike, with the first segment's id and the ``merged`` segment."""
    merged_km = equirectangular_km(
        point_from_prefix("previous.start_"), point_from_prefix("end_")
    )
    merged_hours = seconds_between("previous.start_ts", "end_ts") / HOUR
    is_spike = (
        F.col("too_fast")
        & F.col("previous.too_fast")
        & (F.col("previous.end_ts") == F.col("start_ts"))
        & is_same_point(point_from_prefix("previous.end_"), point_from_prefix("start_"))
        & ~is_too_fast(merged_km, merged_hours, rules.max_kmh)
    )
    lag_columns = [*_FIRST_SEGMENT_COLUMNS, "end_ts", "end_lat", "end_lon", "too_fast"]
    second_id = F.col("segment_id").alias("second_id")
    merged_segment = F.struct(
        *(f"previous.{name}" for name in _FIRST_SEGMENT_COLUMNS),
        *_SECOND_SEGMENT_COLUMNS,
        second_id,
    )
    ordering = track_order()
    return with_previous(segments_df, ordering, lag_columns, is_spike).select(
        "taxi_id",
        *ordering.by,
        F.col("previous.segment_id").alias("first_id"),
        second_id,
        merged_segment.alias("merged"),
    )


def _drop_overlapping_spikes(spikes_df: DataFrame) -> DataFrame:
    """Keep the 1st, 3rd and so on of each run of overlapping spikes, so that no segment is merged twice."""
    overlap_spec = RunSpec(
        ordering=track_order(),
        continues=lambda previous: previous("second_id") == F.col("first_id"),
        merges={"first_id": first, "second_id": last},
    )
    members_df = explode_run_members(spikes_df, overlap_spec, F.col("merged"))
    return members_df.filter(F.col("member_no") % 2 == 0).select("taxi_id", "member.*")
