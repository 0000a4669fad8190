"""Structured Streaming forms of curation, sessions, matches and standings.

The exact jobs merge every micro-batch into a stored event log by event id (the
earliest copy wins even when it arrives last), and recompute only what the
changed events touch. ``dedup_within_watermark`` is the bounded-state
alternative when the first copy to arrive may win.
"""

from matchday.streaming.dedup import dedup_within_watermark
from matchday.streaming.source import event_stream, run_until_caught_up
from matchday.streaming.state import TelemetryStream

__all__ = ["TelemetryStream", "dedup_within_watermark", "event_stream", "run_until_caught_up"]
