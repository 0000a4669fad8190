"""Bounded-state de-duplication of a raw event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import event_time
from matchday.operators.cleaning import drop_invalid_events


def dedup_within_watermark(events: DataFrame, remembered: str = "7 days") -> DataFrame:
    """Drop repeated event ids, remembering each id for a time after it arrived.

    The first copy to arrive wins. What counts is the time of arrival, not of
    the event, so an event is never dropped for being late: only a copy of one
    already seen is. State holds the ids that arrived in the last
    ``remembered``, whatever the stream's length; a copy that arrives later than that
    is kept again.
    """
    return (
        drop_invalid_events(events)
        .select("event_id", "event_type", "event_timestamp", "event_data")
        .withColumns({"event_time": event_time(), "arrived_at": F.current_timestamp()})
        .withWatermark("arrived_at", remembered)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
