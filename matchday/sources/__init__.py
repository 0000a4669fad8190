"""Readers and writers: the raw log, JSON line deliveries, curated Parquet
datasets and relational databases over JDBC."""

from matchday.sources.datasets import (
    dataset_complete,
    prepare_session,
    read_dataset,
    scratch_folder,
    write_dataset,
)
from matchday.sources.events import (
    parse_event_lines,
    read_event_lines,
    read_game_events,
    read_json_lines,
    read_raw_events,
    read_timezones,
)

__all__ = [
    "dataset_complete",
    "parse_event_lines",
    "prepare_session",
    "read_dataset",
    "read_event_lines",
    "read_game_events",
    "read_json_lines",
    "read_raw_events",
    "read_timezones",
    "scratch_folder",
    "write_dataset",
]
