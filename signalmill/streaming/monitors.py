"""Registry of the streaming jobs that can run alongside the main job. Each consumes a message stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalmill.sources.messages import to_measurements
from signalmill.streaming import (
    alarms,
    audit,
    busiest,
    incidents,
    intake,
    resends,
    status_changes,
    totals,
    windows,
)
from signalmill.streaming.job import StreamJob
from signalmill.streaming.replay import Starter


@dataclass(frozen=True)
class Monitor:
    """A job's start and read functions. ``history`` describes the stored table it is initialized from, if any."""

    start: Callable[..., StreamingQuery]
    read: Callable[[StreamJob], DataFrame]
    history: str | None = None


def _adapt_record_starter(start: Starter) -> Starter:
    """Wrap a starter that expects measurement records so that it accepts messages, one record per message."""
    return lambda job, messages: start(job, to_measurements(messages))


MONITORS = {
    "archive": Monitor(intake.start_archive, intake.read_archive),
    "audit": Monitor(audit.start_batch_audit, audit.read_batch_audit),
    "busiest-groups": Monitor(
        _adapt_record_starter(busiest.start_busiest_groups), busiest.read_busiest_groups
    ),
    "dead-letters": Monitor(intake.start_dead_letters, intake.read_dead_letters),
    "incidents": Monitor(
        _adapt_record_starter(incidents.start_incidents), incidents.read_incidents
    ),
    "resends": Monitor(resends.start_resend_filter, resends.read_kept_messages),
    "running-kpis": Monitor(totals.start_running_kpis, totals.read_running_kpis),
    "silences": Monitor(alarms.start_silence_watch, alarms.read_silences),
    "sliding-counts": Monitor(
        windows.start_sliding_counts, windows.read_sliding_counts
    ),
    "status-changes": Monitor(
        _adapt_record_starter(status_changes.start_status_changes),
        status_changes.read_status_changes,
    ),
    "status-totals": Monitor(
        totals.start_status_totals, totals.read_status_totals, "the lake's status table"
    ),
    "weak-signal": Monitor(
        alarms.start_weak_signal_alarms,
        alarms.read_weak_signal_alarms,
        "archived measurements",
    ),
    "window-kpis": Monitor(
        _adapt_record_starter(windows.start_window_kpis), windows.read_window_kpis
    ),
}
