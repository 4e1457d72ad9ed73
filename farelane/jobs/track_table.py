"""Build a track table from the feed, separating vehicles that share a taxi id."""

from pyspark.sql import DataFrame

from farelane.functions.flags import is_plausible_segment
from farelane.operators.segments import feed_to_segments
from farelane.operators.tracks import assign_track_ids
from farelane.rules import DEFAULT_RULES, Rules
from farelane.storage.outputs import write_table
from farelane.storage.scratch import scratch_scope


@scratch_scope()
def store_tracks(feed: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the feed's plausible segments, including duplicates, with ``track_id`` added, and return the table."""
    plausible_segments = (
        feed_to_segments(feed, rules)
        .filter(is_plausible_segment())
        .select(*feed.columns)
    )
    return write_table(assign_track_ids(plausible_segments, rules), path)
