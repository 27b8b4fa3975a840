from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from signalmill.lake import backfill, compaction, history, listing, retention
from signalmill.schemas import STATUS_TABLE_SCHEMA
from signalmill.sources.hourly import read_hourly, write_hourly
from signalmill.sources.parquet_tree import parquet_scan_recursive
from signalmill.sources.storage import Folder
from tests.building import time_at, data_files, measurements
from tests.comparing import assert_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "lake \xe9" / "network-status")


@pytest.fixture
def add_batch(spark, table):
    def write_batch(*minutes, **extra_columns):
        df = spark.createDataFrame(
            [(time_at(minute), "08001", "up", 1) for minute in minutes],
            STATUS_TABLE_SCHEMA,
        )
        write_hourly(
            df.withColumns(
                {name: F.lit(value) for name, value in extra_columns.items()}
            ),
            table,
        )

    return write_batch


@pytest.fixture
def interrupted_at_move(monkeypatch):
    @contextmanager
    def interrupt(fatal_move):
        original_move = Folder.move
        move_counter = count(1)

        def failing_move(folder, name, new_name):
            if next(move_counter) == fatal_move:
                raise InterruptedError
            original_move(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move", failing_move)
            yield

    return interrupt


def test_compaction_preserves_rows_and_columns_and_skips_ineligible_partitions(
    spark, table, add_batch
):
    add_batch(0, 60, 120)
    add_batch(0, 1, 120, note="newer writer")
    original_rows = parquet_scan_recursive(spark, table).collect()
    original_files = data_files(table)
    report_df = compaction.compact_table(spark, table, before=time_at(120))
    assert_rows(
        report_df, [(time_at(0), 2, 1), (time_at(60), 1, 1), (time_at(120), 2, 2)]
    )
    assert_rows(parquet_scan_recursive(spark, table), original_rows)
    assert len(data_files(table) & original_files) == 3


def test_compaction_writes_multiple_files_when_partition_exceeds_target_size(
    spark, table, add_batch
):
    for _ in range(6):
        add_batch(*range(40))
    total_bytes = sum((Path(table) / file).stat().st_size for file in data_files(table))
    assert_rows(
        compaction.compact_table(spark, table, target_bytes=total_bytes // 3 + 1),
        [(time_at(0), 6, 3)],
    )
    assert parquet_scan_recursive(spark, table).count() == 240


@pytest.mark.parametrize("fatal_move", [1, 2, 3])
def test_interrupted_compaction_can_be_retried_without_data_loss(
    spark, table, add_batch, interrupted_at_move, fatal_move
):
    add_batch(0, 60)
    add_batch(1, 61)
    with interrupted_at_move(fatal_move):
        compaction.compact_table(spark, table)
    add_batch(2, 62)
    compaction.compact_table(spark, table)
    assert_rows(
        parquet_scan_recursive(spark, table).select("written_at"),
        [(time_at(m),) for m in (0, 1, 2, 60, 61, 62)],
    )
    assert len(data_files(table)) == 2


def test_compaction_skips_partition_with_concurrent_write(
    spark, table, add_batch, monkeypatch
):
    add_batch(0)
    add_batch(1)
    original_write = compaction._write_pieces
    monkeypatch.setattr(
        compaction, "_write_pieces", lambda *args: (original_write(*args), add_batch(2))
    )
    compaction.compact_table(spark, table)
    assert parquet_scan_recursive(spark, table).count() == 3


@pytest.mark.parametrize("fatal_move", [None, 2, 3])
def test_compaction_ignores_and_preserves_non_data_files(
    spark, table, add_batch, interrupted_at_move, fatal_move
):
    add_batch(0)
    add_batch(1)
    partition_dir = Path(table) / "year=2024/month=03/day=10/hour=02"
    (partition_dir / "upload.tmp").write_text("not data")
    (partition_dir / "empty.parquet").touch()
    if fatal_move:
        with interrupted_at_move(fatal_move):
            compaction.compact_table(spark, table)
    compaction.compact_table(spark, table)
    assert (
        len(data_files(table)) == 1
        and (partition_dir / "upload.tmp").read_text() == "not data"
    )
    assert_rows(
        read_hourly(spark, table, STATUS_TABLE_SCHEMA).select("written_at"),
        [(time_at(0),), (time_at(1),)],
    )


def test_backfill_overwrites_only_partitions_with_valid_rows(spark, table, add_batch):
    add_batch(0, 1, 60, 180)
    untouched_files = {file for file in data_files(table) if "hour=02" not in file}
    invalid_record = {"arrived_at": time_at(60), "signal": None}
    archive_df = measurements(
        spark,
        {"status": "down"},
        invalid_record,
        {"arrived_at": time_at(179)},
        {"arrived_at": time_at(180)},
    )
    for _ in range(2):
        hours = backfill.backfill_status_hours(
            archive_df, table, time_at(0), time_at(180)
        )
        assert_rows(
            backfill.read_backfilled(spark, table, hours).drop("postal_code"),
            [
                (time_at(0), "down", 1, True),
                (time_at(60), "up", 1, False),
                (time_at(120), "up", 1, True),
                (time_at(180), "up", 1, False),
            ],
        )
    assert untouched_files < data_files(table)
    with pytest.raises(ValueError, match="on the hour"):
        backfill.backfill_status_hours(archive_df, table, time_at(30), time_at(180))


@pytest.mark.parametrize("fatal_move", [3, 4, 5, 6, 7])
def test_retention_counts_each_row_once_despite_interruption_and_late_rows(
    spark, tmp_path, table, add_batch, interrupted_at_move, fatal_move
):
    daily_path = str(tmp_path / "daily")
    cutoff = date(2024, 3, 12)
    add_batch(0, 60, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY, 2 * MINUTES_PER_DAY + 1)
    retained_files = {file for file in data_files(table) if "day=12" in file}
    with interrupted_at_move(fatal_move):
        retention.apply_retention(spark, table, daily_path, cutoff)
    add_batch(5)
    for _ in range(2):
        retention.apply_retention(spark, table, daily_path, cutoff)
        assert_rows(
            retention.summarize_retention_tiers(spark, table, daily_path).select(
                "tier", F.day("day"), "stored_rows", "status_count"
            ),
            [("daily", 10, 1, 3), ("daily", 11, 1, 1), ("hourly", 12, 2, 2)],
        )
    assert data_files(table) == retained_files


def test_file_written_during_retention_is_counted_by_next_run(
    spark, tmp_path, table, add_batch, monkeypatch
):
    daily_path = str(tmp_path / "daily")
    original_condense = retention._condense
    add_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(
            retention,
            "_condense",
            lambda *args: (original_condense(*args), add_batch(*[5] * 100)),
        )
        retention.apply_retention(spark, table, daily_path, date(2024, 3, 12))
    assert_rows(
        retention.summarize_retention_tiers(spark, table, daily_path)[
            ["tier", "status_count"]
        ],
        [("daily", 1), ("hourly", 100)],
    )
    retention.apply_retention(spark, table, daily_path, date(2024, 3, 12))
    assert_rows(
        retention.summarize_retention_tiers(spark, table, daily_path)[
            ["tier", "status_count"]
        ],
        [("daily", 101)],
    )


def test_rollup_never_drops_legacy_means_without_counts(spark, table):
    legacy_rows = [
        (time_at(-60), "alpha", "08001", 50.0),
        (time_at(-60), "alpha", "08001", float("inf")),
        (time_at(0), "beta", "08001", 7.0),
    ]
    legacy_schema = "written_at TIMESTAMP_NTZ, operator STRING, postal_code STRING, avg_signal_strength DOUBLE"
    write_hourly(spark.createDataFrame(legacy_rows, legacy_schema), table)
    history.write_kpi_history(measurements(spark, {"signal": 10.0}), table)
    with pytest.raises(SparkRuntimeException, match="without counts"):
        history.roll_up_kpis(spark, table).collect()
    assert_rows(
        history.roll_up_mixed_kpis(spark, table).drop("postal_code"),
        [("alpha", 2, 50.0, None, 1, 10.0, 4.0), ("beta", 1, 7.0, None, 0, None, None)],
    )
    assert_rows(
        history.roll_up_mixed_kpis(spark, table, until=time_at(0))[
            ["operator", "old_rows", "n"]
        ],
        [("alpha", 2, 0)],
    )


def test_missing_written_at_defaults_to_partition_hour(spark, table):
    spark.createDataFrame(
        [("08001", "up", 1)], "postal_code STRING, status STRING, status_count BIGINT"
    ).write.parquet(f"{table}/year=2024/month=03/day=10/hour=02")
    assert_rows(
        read_hourly(spark, table, STATUS_TABLE_SCHEMA, time_at(0), time_at(60)).select(
            "written_at"
        ),
        [(time_at(0),)],
    )


def test_upsert_never_overwrites_newer_row_with_stale_data(spark, tmp_path):
    old = (time_at(0), 9, 9, 1.0, 1.0)
    tied = (time_at(5), 1, 2, 2.0, 2.0)
    newest = (time_at(5), 2, 1, 3.0, None)
    for batch in (
        [("a", newest)],
        [("a", tied), ("b", old)],
        [("a", newest)],
        [("a", old)],
    ):
        batch_df = spark.createDataFrame(
            [(operator, "08001", *row) for operator, row in batch],
            history.LATEST_KPIS_SCHEMA,
        )
        history.upsert_latest_kpis(batch_df, str(tmp_path))
    latest_df = history.read_latest_kpis(spark, str(tmp_path))
    assert_rows(
        latest_df,
        [("a", "08001", time_at(5), 3.0, None), ("b", "08001", time_at(0), 1.0, 1.0)],
    )


def test_builds_table_inventory_from_lake_listing(spark, table, add_batch):
    add_batch(0, 60)
    (Path(table) / "notes.txt").write_text("not data")
    inventory_df = listing.build_table_inventory(
        listing.list_lake(spark, str(Path(table).parent)), prefix=""
    )
    total_bytes = sum((Path(table) / file).stat().st_size for file in data_files(table))
    assert_rows(
        inventory_df.drop("last_modified"), [("network-status", 2, total_bytes, 1)]
    )
