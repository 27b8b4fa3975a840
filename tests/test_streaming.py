import logging
import os
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from signalmill.schemas import STATUS_TABLE
from signalmill.sources.snapshots import ChangeTable, SnapshotTable
from signalmill.sources.tables import read_table
from signalmill.sources.topics import FolderTopic
from signalmill.streaming import (
    alarms,
    audit,
    busiest,
    duckdb_sql,
    incidents,
    kpi_job,
    queries,
    resends,
    status_changes,
    totals,
    windows,
)
from signalmill.streaming.job import StreamJob
from signalmill.streaming.replay import replay
from tests.building import time_at, data_files, measurements, messages, payload
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan, run_sql

# Jobs whose results span micro-batches: query name -> (source table, start function, result reader).
STATEFUL_JOBS = {
    "stream_batch_audit": (
        "stream_messages",
        audit.start_batch_audit,
        audit.read_batch_audit,
    ),
    "stream_drop_resent_messages": (
        "stream_messages",
        resends.start_resend_filter,
        resends.read_kept_messages,
    ),
    "stream_running_kpis": (
        "stream_messages",
        totals.start_running_kpis,
        totals.read_running_kpis,
    ),
    "stream_silent_carriers": (
        "stream_messages",
        alarms.start_silence_watch,
        alarms.read_silences,
    ),
    "stream_sliding_status_counts": (
        "stream_messages",
        windows.start_sliding_counts,
        windows.read_sliding_counts,
    ),
    "stream_five_minute_kpis": (
        "measurements",
        windows.start_window_kpis,
        windows.read_window_kpis,
    ),
    "stream_down_sessions": (
        "measurements",
        incidents.start_incidents,
        incidents.read_incidents,
    ),
    "stream_status_changes": (
        "measurements",
        status_changes.start_status_changes,
        status_changes.read_status_changes,
    ),
}


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda name="job": StreamJob(
        spark, name, str(tmp_path / "work"), interval=None
    )


@pytest.fixture
def run(spark, tmp_path, new_job):
    """Return a helper that appends rows to the source, (re)starts the job and processes all available data."""

    def append_and_run(start, df, name="job"):
        df.write.parquet(str(tmp_path / "source"), "append")
        job = new_job(name)
        start(
            job, spark.readStream.schema(df.schema).parquet(str(tmp_path / "source"))
        ).awaitTermination()
        return job

    return append_and_run


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "lake")


def inject_failure_after(method):
    def write_then_fail(*args):
        method(*args)
        raise OSError("made-up failure")

    return write_then_fail


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_results_are_unaffected_by_batch_boundaries_restarts_and_failures(
    spark, rough_dir, run, monkeypatch, name
):
    table, start, read = STATEFUL_JOBS[name]
    source_df = read_table(spark, rough_dir, table)
    sorted_rows = source_df.orderBy("arrived_at", source_df.columns[0]).toArrow()
    offsets = [
        0,
        *sorted(random.Random(name).sample(range(len(sorted_rows)), 4)),
        len(sorted_rows),
    ]
    batches = [
        spark.createDataFrame(sorted_rows[lo:hi], source_df.schema)
        for lo, hi in zip(offsets, offsets[1:])
    ]
    run(start, batches[0])
    run(start, batches[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(SnapshotTable, "write", inject_failure_after(SnapshotTable.write))
        patch.setattr(StreamJob, "append", inject_failure_after(StreamJob.append))
        run(start, batches[2])
    run(start, batches[3])
    assert_matches_sql(
        read(run(start, batches[4])).drop("payload"),
        getattr(duckdb_sql, name.upper()),
        rough_dir,
    )


@pytest.mark.parametrize("name", ["stream_batch_audit", "stream_five_minute_kpis"])
def test_results_are_unaffected_by_delivery_order(spark, rough_dir, run, name):
    table, start, read = STATEFUL_JOBS[name]
    source_df = read_table(spark, rough_dir, table)
    for bucket in range(3):
        job = run(start, source_df.filter(f"pmod(hash(*), 3) = {bucket}"))
    assert_matches_sql(read(job), getattr(duckdb_sql, name.upper()), rough_dir)


def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, run, lake, monkeypatch
):
    start = partial(kpi_job.start_kpi_job, lake_root=lake)
    append_hourly = StreamJob.append_hourly

    def fail_on_status_table(job, df, path, batch_id):
        if path.endswith(STATUS_TABLE):
            raise OSError("made-up failure")
        append_hourly(job, df, path, batch_id)

    run(start, messages(spark, {}))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "append_hourly", fail_on_status_table)
        run(start, messages(spark, {}, {"payload": payload(signal=50)}))
    assert_rows(kpi_job.reconcile_tables(spark, lake), [("08001", 3, 1, 30.0, 4.0)])

    run(start, messages(spark))
    assert_rows(kpi_job.reconcile_tables(spark, lake), [("08001", 3, 3, 30.0, 4.0)])
    # The retried batch reuses the processing time of its first attempt.
    assert_rows(
        kpi_job.read_operator_table(spark, lake).select("written_at", "n"),
        kpi_job.read_status_table(spark, lake).select("written_at", "status_count"),
    )
    files = data_files(lake)
    run(start, messages(spark))
    assert data_files(lake) == files


def test_batch_without_valid_rows_is_logged_and_writes_no_files(
    spark, run, lake, caplog
):
    with caplog.at_level(logging.INFO, kpi_job.logger.name):
        run(
            partial(kpi_job.start_kpi_job, lake_root=lake),
            messages(spark, *[{"payload": payload(status=None)}] * 12),
        )
    assert "batch 0: 12 rows, 0 of them clean" in caplog.text
    assert "signal:float" in caplog.text and caplog.text.count("Row(") == 10
    assert not data_files(lake)


def test_jobs_with_separate_checkpoints_can_write_to_same_lake(spark, run, lake):
    run(
        partial(kpi_job.start_kpi_job, lake_root=lake),
        messages(spark, {}),
        name="first",
    )
    run(partial(kpi_job.start_kpi_job, lake_root=lake), messages(spark), name="second")
    assert_rows(kpi_job.reconcile_tables(spark, lake), [("08001", 2, 2, 20.0, 4.0)])


@pytest.mark.parametrize(
    ("skips", "expected"), [((True, True, True), "bc"), ((False, True, True), "abc")]
)
def test_skip_backlog_applies_only_on_first_start(spark, run, lake, skips, expected):
    for status, skip in zip("abc", skips):
        start = partial(kpi_job.start_kpi_job, lake_root=lake, skip_backlog=skip)
        run(start, messages(spark, {"payload": payload(status=status)}))
    assert_rows(kpi_job.read_status_table(spark, lake).select("status"), zip(expected))


def test_live_job_keeps_running_and_partitions_by_processing_time(
    spark, tmp_path, lake
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.send(messages(spark, {}))
    job = StreamJob(spark, "live", str(tmp_path), interval=timedelta(seconds=0.2))
    query = kpi_job.start_kpi_job(job, topic.stream(spark), lake)
    try:
        query.processAllAvailable()
        topic.send(messages(spark, {}, {}))
        query.processAllAvailable()
    finally:
        query.stop()
    batches = kpi_job.read_operator_table(spark, lake).orderBy("written_at").collect()
    assert [batch.n for batch in batches] == [1, 2]
    assert abs(
        datetime.now(UTC).replace(tzinfo=None) - batches[1].written_at
    ) < timedelta(minutes=1)
    assert len(list((tmp_path / "lake" / STATUS_TABLE / "_receipts").iterdir())) == 1


def test_live_kpi_feed_processes_every_valid_message(spark, tables):
    _, expected = run_sql(
        f"SELECT table_name, sum(n) FROM ({duckdb_sql.STREAM_KPIS_TO_LAKE}) GROUP BY ALL",
        tables,
    )
    live_df = queries.live_broker_kpi_feed(
        spark, tables, interval=timedelta(seconds=0.2)
    )
    assert_rows(live_df.groupBy("table_name").sum("n"), expected)


def test_backlog_is_rate_limited_and_fully_read_regardless_of_file_age(
    spark, tmp_path, lake
):
    topic = FolderTopic(str(tmp_path / "stream_messages.parquet"), batch_bytes=1)
    for mtimes in ([2e9, 2e9 + 1], [1e9]):
        for mtime in mtimes:
            existing_files = data_files(topic.path)
            topic.send(messages(spark, {}))
            for file in data_files(topic.path) - existing_files:
                os.utime(f"{topic.path}/{file}", (mtime, mtime))
        kpi_job.run_kpi_job(spark, "kpis", topic, lake, str(tmp_path), interval=None)
    assert_rows(kpi_job.read_operator_table(spark, lake).select("n"), [(1,)] * 3)
    live_df = queries.live_broker_kpi_feed(
        spark, str(tmp_path), timedelta(seconds=0.2), batch_bytes=1
    )
    assert_rows(live_df.groupBy("table_name").sum("n").drop("table_name"), [(3,), (3,)])


def test_message_is_not_deduplicated_against_later_arrival(spark, run):
    for message_id, minute in enumerate([180, 0, 30, 200]):
        job = run(
            resends.start_resend_filter,
            messages(spark, {"arrived_at": time_at(minute)}, first_id=message_id),
        )
    assert_rows(resends.read_kept_messages(job).select("message_id"), [(0,), (1,)])


def test_batch_writes_state_only_for_its_keys_and_quarantines_late_records(spark, run):
    initial_records = (
        {"postal_code": str(code), "arrived_at": time_at(10)} for code in range(50)
    )
    run(status_changes.start_status_changes, measurements(spark, *initial_records))
    late, change = (
        {"postal_code": "7", "arrived_at": time_at(minute), "status": "down"}
        for minute in (5, 15)
    )
    job = run(status_changes.start_status_changes, measurements(spark, late, change))
    assert_rows(job.read("late", "arrived_at TIMESTAMP_NTZ"), [(time_at(5),)])
    assert_rows(
        status_changes.read_status_changes(job).select("arrived_at", "old_since"),
        [(time_at(15), time_at(10))],
    )
    assert (
        spark.read.parquet(
            job.table_path("unfinished_runs/changes/_writes/1.*")
        ).count()
        == 1
    )


def test_late_report_for_closed_incident_is_quarantined(spark, run):
    for minute in (0, 300, 10):
        report = {
            "status": "down",
            "timestamp": str(time_at(minute)),
            "arrived_at": time_at(minute),
        }
        job = run(incidents.start_incidents, measurements(spark, report))
    assert_rows(
        incidents.read_incidents(job).select("first_report"),
        [(time_at(0),), (time_at(300),)],
    )
    assert_rows(job.read("late", "measured_at TIMESTAMP_NTZ"), [(time_at(10),)])


def test_dropped_duplicate_extends_deduplication_window(spark, run):
    for message_id, minute in enumerate([0, 60, 120, 180.01]):
        job = run(
            resends.start_resend_filter,
            messages(spark, {"arrived_at": time_at(minute)}, first_id=message_id),
        )
    assert_rows(resends.read_kept_messages(job).select("message_id"), [(0,), (3,)])


def test_retried_batch_is_not_double_counted_in_totals(spark, run, monkeypatch):
    seed_df = spark.createDataFrame(
        [("08001", "up", 5)] * 2,
        "postal_code STRING, status STRING, status_count BIGINT",
    )
    start = partial(totals.start_status_totals, stored_counts=seed_df)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        run(start, messages(spark, {}))
        patch.setattr(ChangeTable, "write", inject_failure_after(ChangeTable.write))
        run(start, messages(spark, {}, {"payload": payload(status="down")}))
    job = run(start, messages(spark))
    assert_rows(
        totals.read_status_totals(job),
        [("08001", "up", 10, 2, 12), ("08001", "down", 0, 1, 1)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_alarms_use_initial_baselines_and_fire_once(spark, run, broadcast_bytes):
    readings = [
        {"payload": payload(signal=level, postal_code=code)}
        for level in (10, 9)
        for code in ("08001", "rare")
    ]
    archive_df = measurements(spark, *[{}] * 5, *[{"postal_code": "rare"}] * 4)
    start = partial(alarms.start_weak_signal_alarms, broadcast_bytes=broadcast_bytes)
    run(partial(start, archive=archive_df), messages(spark, *readings))
    restart = partial(start, archive=archive_df.limit(0))
    job = run(restart, messages(spark, *readings, first_id=5))
    assert_rows(
        alarms.read_weak_signal_alarms(job).select("message_id", "baseline_signal"),
        [(3, 20.0), (7, 20.0)],
    )


def test_valid_records_with_late_future_or_unknown_event_time_are_quarantined(
    spark, run
):
    times = [
        str(time_at(-10)),
        str(time_at(1)),
        str(time_at(-10.05)),
        str(time_at(1.05)),
        "2036-01-01 00:00:00",
        "02:00:00",
        None,
    ]
    run(
        windows.start_window_kpis,
        measurements(spark, *({"timestamp": ts} for ts in times), {"signal": None}),
    )
    job = run(windows.start_window_kpis, measurements(spark, {"timestamp": times[0]}))
    assert_rows(
        windows.read_window_kpis(job).select("window_start", "n"),
        [(time_at(-10), 2), (time_at(0), 1)],
    )
    assert_rows(job.read("off_time", "timestamp STRING"), zip(times[2:]))


def test_edge_case_and_duplicate_records_are_aggregated_or_quarantined_unchanged(
    spark, run
):
    with_nulls = {"record_id": 1, "network": None, "provider": None, "activity": None}
    null_ts = {**with_nulls, "timestamp": None}
    off_time_df = measurements(
        spark,
        null_ts,
        null_ts,
        {"timestamp": ""},
        {"arrived_at": None},
        {"arrived_at": time_at(60)},
    )
    run(windows.start_window_kpis, measurements(spark))
    on_time_df = measurements(
        spark, with_nulls, with_nulls, {"operator": ""}, {"operator": None}
    )
    job = run(windows.start_window_kpis, on_time_df.union(off_time_df))
    assert_rows(
        windows.read_window_kpis(job),
        [(time_at(0), "alpha", 2, 20.0, None), (time_at(0), "", 1, 20.0, 4.0)],
    )
    quarantined_df = spark.read.parquet(job.table_path("off_time"))
    assert quarantined_df.dtypes == off_time_df.dtypes
    assert_rows(quarantined_df, off_time_df)


def test_window_job_writes_do_not_reparse_event_timestamps(spark, run, monkeypatch):
    plans = []
    monkeypatch.setattr(
        StreamJob,
        "append",
        lambda job, df, path, batch_id: plans.append(get_physical_plan(df)),
    )
    run(windows.start_window_kpis, measurements(spark, {}, {"timestamp": None}))
    assert ["RLIKE" in plan for plan in plans] == [False, False]


def test_replay_delivers_micro_batches_in_arrival_order(spark, new_job):
    batches = []

    def start(job, stream_df):
        return job.for_each_batch(
            stream_df,
            lambda batch_df, _: batches.append(sorted(batch_df.toPandas().arrived_at)),
        )

    replay(
        new_job(),
        measurements(spark, *({"arrived_at": time_at(7 * i % 12)} for i in range(12))),
        start,
        3,
    )
    assert batches == [
        [time_at(offset + i) for i in range(3)] for offset in range(0, 12, 3)
    ]


def test_out_of_order_message_does_not_trigger_false_silence_alarm(spark, run):
    run(alarms.start_silence_watch, messages(spark, {"arrived_at": time_at(45)}))
    job = run(
        alarms.start_silence_watch,
        messages(spark, {"arrived_at": time_at(20)}, {"arrived_at": time_at(70)}),
    )
    assert alarms.read_silences(job).isEmpty()


def test_late_report_merges_two_open_incidents(spark, run):
    def down_report(event_min, arrival_min, operator):
        return {
            "status": "down",
            "timestamp": str(time_at(event_min)),
            "arrived_at": time_at(arrival_min),
            "operator": operator,
        }

    job = run(
        incidents.start_incidents,
        measurements(spark, down_report(0, 0, "alpha"), down_report(60, 90, None)),
    )
    assert incidents.read_incidents(job).count() == 2
    run(incidents.start_incidents, measurements(spark, down_report(30, 90, "beta")))
    run(incidents.start_incidents, measurements(spark, down_report(200, 200, "alpha")))
    assert_rows(
        job.read("closed_incidents", incidents.INCIDENT_SCHEMA),
        [("08001", time_at(0), time_at(60), 3, 2)],
    )


def test_record_duplicated_across_batches_is_counted_once(spark, run):
    run(status_changes.start_status_changes, measurements(spark, {}, {}))
    duplicate_and_change_df = measurements(
        spark, {"record_id": 2}, {"record_id": 3, "status": "off"}
    )
    job = run(status_changes.start_status_changes, duplicate_and_change_df)
    assert_rows(
        status_changes.read_status_changes(job).select("record_id", "old_reports"),
        [(3, 2)],
    )


def test_busiest_groups_finds_all_heavy_hitters_with_few_counters(spark, run):
    rng, exact_counts = random.Random(5), Counter()
    for hot_key in ("early", "early", "late"):
        codes = [rng.choice([hot_key, "steady", str(rng.random())]) for _ in range(300)]
        exact_counts.update(codes)
        batch_df = measurements(
            spark, {"operator": None}, *({"postal_code": code} for code in codes)
        )
        job = run(partial(busiest.start_busiest_groups, counters=20), batch_df)
    results = busiest.read_busiest_groups(job, share=0.08, counters=20).collect()
    assert {(row.postal_code, row.total_rows) for row in results} == {
        ("early", 900),
        ("late", 900),
        ("steady", 900),
    }
    assert all(
        0 <= exact_counts[row.postal_code] - row.count_estimate <= 900 / 20
        for row in results
    )
    assert job.snapshots("summary", busiest.SUMMARY_SCHEMA).read().count() == 20


def test_approx_busiest_groups_estimates_are_within_error_bounds(spark, tables):
    archive_df = read_table(spark, tables, "measurements")
    exact_counts = Counter(
        map(tuple, archive_df.select("operator", "postal_code").dropna().collect())
    )
    results = {
        (row.operator, row.postal_code): row
        for row in queries.approx_busiest_groups(spark, tables).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * exact_counts.total()
    } <= set(results)
    for key, row in results.items():
        assert (
            row.total_rows == exact_counts.total()
            and exact_counts[key] >= 0.004 * row.total_rows
        )
        assert abs(row.count_estimate - exact_counts[key]) <= 0.001 * row.total_rows
